SELECT week_start, category, count(*) FILTER (on_time) AS txn_rows,
    count(*) FILTER (on_time AND amount >= 5000) AS large_rows,
    coalesce(round(fsum(amount) FILTER (on_time), 2), 0) AS total_amount,
    count(*) FILTER (NOT on_time) AS late_rows
FROM (
    SELECT *, date_trunc('week', txn_date)::DATE AS week_start,
        load_time::DATE - week_start < 14 AS on_time
    FROM txn_loads
)
GROUP BY week_start, category
