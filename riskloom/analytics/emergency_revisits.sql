WITH encounters AS (
    SELECT provider,
        (
            SELECT min(later.visit_date) - e.visit_date
            FROM visit_loads AS later
            WHERE later.member_id = e.member_id AND later.visit_date > e.visit_date
                AND later.is_emergency = 1
        ) AS wait
    FROM (SELECT DISTINCT member_id, provider, visit_date FROM visit_loads) AS e
)
SELECT provider, count(*) AS encounters, count(*) FILTER (wait <= 30) AS revisits,
    revisits / count(*) AS revisit_rate, avg(wait) FILTER (wait <= 30) AS mean_days
FROM encounters
GROUP BY provider
