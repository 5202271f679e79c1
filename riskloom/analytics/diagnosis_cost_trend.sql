-- uses: claims
WITH monthly AS (
    SELECT diagnosis, date_trunc('month', visit_date)::DATE AS month_start, count(*) AS claims,
        coalesce(round(fsum(billed_amt), 2), 0) AS billed
    FROM claims
    GROUP BY ALL
)
SELECT m.*,
    round(fsum(past.billed) FILTER (year(past.month_start) = year(m.month_start)), 2)
        AS billed_year_to_date,
    m.billed / nullif(
        max(past.billed) FILTER (past.month_start = m.month_start - INTERVAL 1 MONTH), 0
    ) AS month_ratio,
    m.billed / nullif(
        max(past.billed) FILTER (past.month_start = m.month_start - INTERVAL 12 MONTH), 0
    ) AS year_ratio
FROM monthly AS m
JOIN monthly AS past
    ON past.diagnosis IS NOT DISTINCT FROM m.diagnosis AND past.month_start <= m.month_start
GROUP BY m.diagnosis, m.month_start, m.claims, m.billed
