-- uses: member_events
WITH monthly AS (
    SELECT member_id, date_trunc('month', day)::DATE AS month_start,
        sum(points)::BIGINT AS month_points
    FROM member_events
    GROUP BY ALL
)
SELECT m.*,
    (sum(past.month_points) FILTER (past.month_start > m.month_start - INTERVAL 12 MONTH))::BIGINT
        AS trailing_score,
    sum(past.month_points)::BIGINT AS cumulative_score
FROM monthly AS m
JOIN monthly AS past ON past.member_id = m.member_id AND past.month_start <= m.month_start
GROUP BY ALL
