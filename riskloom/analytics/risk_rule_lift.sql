WITH rules (rule, points) AS (
    VALUES ('high_cost', 5), ('emergency', 4), ('large_payment', 3), ('suspicious_merchant', 3),
        ('international', 2)
), raised AS (
    SELECT member_id,
        unnest([
            if(billed_amt >= 20000, 'high_cost', NULL), if(is_emergency = 1, 'emergency', NULL)
        ]) AS rule
    FROM visit_loads
    WHERE visit_date < '2025-07-01' AND load_time < '2025-07-01'
    UNION
    SELECT member_id,
        unnest([
            if(amount >= 5000, 'large_payment', NULL),
            if(lower(merchant) IN ('fraud', 'suspect', 'unknown'), 'suspicious_merchant', NULL),
            if(is_international = 1, 'international', NULL)
        ])
    FROM txn_loads
    WHERE txn_date < '2025-07-01' AND load_time < '2025-07-01'
), outcomes AS (
    SELECT DISTINCT member_id,
        member_id IN (
            SELECT member_id FROM visit_loads
            WHERE billed_amt >= 20000 AND visit_date BETWEEN '2025-07-01' AND '2025-12-31'
        )::INT AS costly
    FROM member_loads
    WHERE member_id IS NOT NULL AND load_time < '2025-07-01'
), judged AS (
    SELECT rule, costly, raised.member_id IS NOT NULL AS flagged
    FROM (SELECT *, unnest((SELECT list(rule) FROM rules)) AS rule FROM outcomes)
    LEFT JOIN raised USING (member_id, rule)
)
SELECT rule, points, count(*) FILTER (flagged) AS flagged_members,
    avg(costly) FILTER (flagged) AS flagged_rate, avg(costly) FILTER (NOT flagged) AS other_rate,
    flagged_rate / nullif(other_rate, 0) AS lift
FROM rules
LEFT JOIN judged USING (rule)
GROUP BY rule, points
