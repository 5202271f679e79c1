WITH loaded AS (
    SELECT * FROM visit_loads WHERE visit_id IS NOT NULL AND load_time < '2026-01-01'
), first_versions AS (
    SELECT *
    FROM loaded
    QUALIFY row_number() OVER (
        PARTITION BY visit_id ORDER BY load_time, visit_date, billed_amt
    ) = 1
), bills AS (
    SELECT date_trunc('month', visit_date)::DATE AS month_start, coalesce(billed_amt, 0) AS billed,
        date_diff('month', visit_date, DATE '2025-12-01')::INT AS months_developed,
        greatest(date_diff('month', visit_date, load_time::DATE), 0) AS delay
    FROM first_versions
    WHERE visit_date >= (SELECT date_trunc('month', min(load_time)) FROM loaded)
        AND visit_date < '2026-01-01'
), growth AS (
    SELECT step,
        fsum(billed) FILTER (delay <= step) / nullif(fsum(billed) FILTER (delay < step), 0)
            AS factor
    FROM (SELECT *, unnest(range(1, months_developed + 1)) AS step FROM bills)
    GROUP BY step
)
SELECT month_start, months_developed, fsum(billed) AS billed_so_far,
    fsum(billed) * (SELECT coalesce(product(factor), 1) FROM growth WHERE step > months_developed)
        AS estimated_final,
    fsum(billed) * (
        SELECT coalesce(product(factor), 1) - 1 FROM growth WHERE step > months_developed
    ) AS unreported
FROM bills
GROUP BY month_start, months_developed
