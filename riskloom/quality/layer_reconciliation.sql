-- uses: parsed_rows
WITH fates AS (
    SELECT dataset, coalesce(billed_amt, amount) AS money,
        CASE
            WHEN member_id IS NULL THEN 'rejected'
            WHEN dataset = 'members' THEN
                if(row_number() OVER (PARTITION BY dataset, member_id) = 1, 'scored', 'duplicate')
            WHEN coalesce(visit_date, txn_date) IS NULL THEN 'rejected'
            WHEN bool_or(dataset = 'members') OVER (PARTITION BY member_id) THEN 'scored'
            ELSE 'orphan'
        END AS fate
    FROM parsed_rows
    WHERE delivery = 'cells'
)
SELECT dataset, fate, count(*) AS row_count,
    if(dataset = 'members', NULL, coalesce(fsum(money), 0)) AS total_amount
FROM fates
GROUP BY dataset, fate
