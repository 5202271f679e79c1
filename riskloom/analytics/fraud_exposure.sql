WITH RECURSIVE neighbors AS (
    SELECT DISTINCT member_id, merchant FROM txn_loads WHERE merchant IS NOT NULL
), records AS (
    SELECT member_id,
        max(if(txn_id IN (SELECT txn_id FROM fraud_reviews WHERE is_fraud = 1), 1, 0)) AS confirmed
    FROM txn_loads
    GROUP BY member_id
), spread (iteration, member_id, confirmed, merchants, exposure) AS (
    SELECT 0, member_id, confirmed, 0::BIGINT, confirmed::DOUBLE FROM records
    UNION ALL
    SELECT iteration + 1, member_id, confirmed, count(*), (confirmed + avg(merchant_value)) / 2
    FROM (
        SELECT *, avg(exposure) OVER (PARTITION BY merchant) AS merchant_value
        FROM neighbors
        JOIN spread USING (member_id)
        WHERE iteration < 10
    )
    GROUP BY iteration, member_id, confirmed
)
SELECT * EXCLUDE (iteration) FROM spread WHERE iteration = 10
