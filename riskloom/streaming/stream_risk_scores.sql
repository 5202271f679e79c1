-- uses: member_events
SELECT member_id, count(*) FILTER (dataset = 'visits') AS total_visits,
    count(*) FILTER (dataset = 'transactions') AS total_transactions,
    sum(points)::BIGINT AS risk_score, max(load_time) AS last_load_time
FROM member_events
GROUP BY member_id
