WITH RECURSIVE risky AS (
    SELECT DISTINCT member_id, merchant, txn_date
    FROM txn_loads
    WHERE amount >= 5000 AND is_international = 1
), links AS (
    SELECT a.member_id, b.member_id AS partner, merchant, txn_date
    FROM risky AS a
    JOIN risky AS b USING (merchant, txn_date)
    WHERE a.member_id <> b.member_id
), reached (member_id, origin) AS (
    SELECT member_id, member_id FROM links
    UNION
    SELECT partner, origin FROM reached JOIN links USING (member_id) WHERE origin < partner
)
SELECT member_id, ring_id, count(*) OVER (PARTITION BY ring_id) AS ring_size, shared_days
FROM (SELECT member_id, min(origin) AS ring_id FROM reached GROUP BY member_id)
JOIN (
    SELECT member_id, count(DISTINCT (merchant, txn_date)) AS shared_days FROM links GROUP BY 1
) USING (member_id)
