WITH delivered (dataset, raw_id, raw_member_id, raw_date) AS (
    SELECT 'visits', visit_id, member_id, date FROM raw_visits
    UNION ALL
    SELECT 'transactions', txn_id, member_id, txn_date FROM raw_transactions
)
SELECT *,
    CASE
        WHEN coalesce(raw_member_id, '') = '' THEN 'missing'
        WHEN try_cast(
            regexp_extract(raw_member_id, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS BIGINT
        ) IS NULL THEN 'malformed'
    END AS member_problem,
    CASE
        WHEN coalesce(raw_date, '') = '' THEN 'missing'
        WHEN try_cast(regexp_extract(raw_date, '^\d{4}-\d{2}-\d{2}$') AS DATE) IS NULL
            THEN 'malformed'
    END AS date_problem
FROM delivered
WHERE member_problem IS NOT NULL OR date_problem IS NOT NULL
