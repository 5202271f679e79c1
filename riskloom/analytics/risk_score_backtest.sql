-- uses: member_events
WITH past AS (
    SELECT member_id, sum(points) AS score
    FROM member_events
    WHERE day < '2025-07-01' AND load_time < '2025-07-01'
    GROUP BY member_id
), later AS (
    SELECT member_id, fsum(paid_amt) AS paid, max(billed_amt) AS largest_bill
    FROM visit_loads
    WHERE visit_date BETWEEN '2025-07-01' AND '2025-12-31'
    GROUP BY member_id
)
SELECT
    list_max(list_filter([0, 1, 5, 10, 20, 50], lambda b: b <= coalesce(score, 0))) AS band_start,
    count(*) AS members, coalesce(fsum(paid), 0) AS later_paid,
    later_paid / count(*) AS paid_per_member,
    count(*) FILTER (largest_bill >= 20000) / count(*) AS high_cost_rate
FROM (
    SELECT DISTINCT member_id FROM member_loads
    WHERE member_id IS NOT NULL AND load_time < '2025-07-01'
)
LEFT JOIN past USING (member_id)
LEFT JOIN later USING (member_id)
GROUP BY 1
