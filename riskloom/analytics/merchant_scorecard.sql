WITH keyed AS (
    SELECT *,
        nullif(trim(regexp_replace(lower(merchant), '[\t-\r\x{85}\p{Z}]+', ' ', 'g'), ' '), '')
            AS merchant_key,
        count(*) OVER (PARTITION BY merchant_key, member_id) AS member_rows
    FROM txn_loads
)
SELECT merchant_key, count(*) AS txn_rows, count(DISTINCT member_id) AS members,
    coalesce(round(fsum(amount), 2), 0) AS total_amount, avg(if(amount < 0, 1, 0)) AS refund_rate,
    avg(if(amount >= 5000, 1, 0)) AS large_rate,
    avg(if(is_international = 1, 1, 0)) AS international_rate,
    max(member_rows) / count(*) AS top_member_share
FROM keyed
GROUP BY merchant_key
