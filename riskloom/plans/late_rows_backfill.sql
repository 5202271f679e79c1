-- uses: payments
WITH earlier AS (
    SELECT *
    FROM txn_loads
    WHERE txn_id IS NOT NULL AND load_time < '2025-12-01'
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY load_time DESC, member_id, txn_date) = 1
), states AS (
    SELECT false AS afterwards, * FROM earlier UNION ALL SELECT true, * FROM payments
)
SELECT year(txn_date)::INT AS year, month(txn_date)::INT AS month,
    count(*) FILTER (NOT afterwards) AS rows_before, count(*) FILTER (afterwards) AS rows_after,
    coalesce(round(fsum(amount) FILTER (afterwards), 2), 0) AS amount_after,
    bool_or(
        txn_id IN (
            SELECT txn_id FROM txn_loads WHERE load_time >= '2025-12-01' AND txn_id IS NOT NULL
        )
    ) AS touched
FROM states
GROUP BY 1, 2
