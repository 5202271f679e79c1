-- uses: member_events
SELECT dataset, date_trunc('month', day)::DATE AS month_start, count(*) AS row_count,
    count(*) FILTER (delay > 1) AS late_rows, count(*) FILTER (delay < 0) AS future_rows,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_lag,
    list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_lag, max(delay) AS max_lag
FROM (SELECT *, (load_time::DATE - day)::INT AS delay FROM member_events)
GROUP BY 1, 2
