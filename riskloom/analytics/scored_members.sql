-- uses: members, member_events
-- Each member with its risk score and the score's two portions.
SELECT m.*, coalesce(sum(points), 0)::BIGINT AS risk_score,
    coalesce(sum(points) FILTER (dataset = 'visits'), 0)::BIGINT AS visit_points,
    coalesce(sum(points) FILTER (dataset = 'transactions'), 0)::BIGINT AS payment_points
FROM members AS m
LEFT JOIN member_events USING (member_id)
GROUP BY ALL
