WITH member_months AS (
    SELECT member_id,
        unnest((SELECT list(DISTINCT date_trunc('month', visit_date)::DATE) FROM visit_loads))
            AS month_start
    FROM (SELECT DISTINCT member_id FROM member_loads WHERE member_id IS NOT NULL)
)
SELECT month_start, income_bracket, count(DISTINCT g.member_id) AS enrolled,
    count(visit_date) AS visits, coalesce(fsum(paid_amt), 0) AS paid,
    paid / enrolled AS paid_per_member, 1000 * visits / enrolled AS visits_per_1000
FROM member_months AS g
ASOF JOIN member_loads AS m
    ON m.member_id = g.member_id AND m.load_time < g.month_start + INTERVAL 1 MONTH
LEFT JOIN visit_loads AS v
    ON v.member_id = g.member_id AND date_trunc('month', v.visit_date) = g.month_start
WHERE lower(trim(member_status, ' ')) = 'active'
GROUP BY month_start, income_bracket
