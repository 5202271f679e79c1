-- uses: claims
WITH gaps AS (
    SELECT *,
        visit_date - lag(visit_date) OVER (PARTITION BY member_id, diagnosis ORDER BY visit_date)
            AS gap
    FROM claims
    WHERE diagnosis IS NOT NULL
), numbered AS (
    SELECT *,
        count(*) FILTER (gap > 30) OVER (PARTITION BY member_id, diagnosis ORDER BY visit_date)
            AS episode
    FROM gaps
)
SELECT member_id, diagnosis, min(visit_date) AS start_date, max(visit_date) AS end_date,
    count(*) AS claims, count(DISTINCT provider) AS providers,
    count(*) FILTER (is_emergency = 1) AS emergencies,
    coalesce(round(fsum(billed_amt), 2), 0) AS total_billed
FROM numbered
GROUP BY member_id, diagnosis, episode
