WITH keyed AS (
    SELECT 'visits' AS dataset, visit_id AS key_id, load_time,
        dense_rank() OVER (
            ORDER BY member_id, visit_date, diagnosis, billed_amt, paid_amt, provider, is_emergency,
                claim_status
        ) AS version
    FROM visit_loads
    UNION ALL
    SELECT 'transactions', txn_id, load_time,
        dense_rank() OVER (
            ORDER BY member_id, txn_date, category, amount, payment_method, merchant,
                is_international
        )
    FROM txn_loads
), compared AS (
    SELECT *, version <> min(version) OVER (PARTITION BY dataset, key_id, load_time) AS conflicts
    FROM keyed
    WHERE key_id IS NOT NULL
)
SELECT dataset, key_id, count(*) AS row_count, count(DISTINCT load_time) AS load_count,
    count(DISTINCT version) AS versions,
    if(bool_or(conflicts), 'conflict', if(versions > 1, 'corrected', 'repeated')) AS kind
FROM compared
GROUP BY dataset, key_id
HAVING count(*) > 1
