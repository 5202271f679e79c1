WITH banded AS (
    SELECT category, date_trunc('month', txn_date)::DATE AS month_start,
        len(list_filter([100, 500, 1000, 5000, 20000], lambda cut: amount >= cut)) AS own_band,
        unnest(range(6)) AS band
    FROM txn_loads
    WHERE amount IS NOT NULL
), shares AS (
    SELECT category, month_start, band, count(*) AS row_count,
        (count(*) FILTER (own_band = band) + 1) / (count(*) + 6) AS share
    FROM banded
    GROUP BY ALL
)
SELECT p.category, p.month_start, p.row_count,
    sum((p.share - q.share) * ln(p.share / q.share)) AS drift
FROM shares AS p
LEFT JOIN shares AS q
    ON q.category IS NOT DISTINCT FROM p.category AND q.band = p.band
    AND q.month_start = p.month_start - INTERVAL 1 MONTH
GROUP BY ALL
