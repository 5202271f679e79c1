WITH loaded AS (
    SELECT dataset, load_time::DATE AS load_date, count(*) AS row_count
    FROM (
        SELECT 'members' AS dataset, load_time FROM member_loads
        UNION ALL SELECT 'visits', load_time FROM visit_loads
        UNION ALL SELECT 'transactions', load_time FROM txn_loads
    )
    GROUP BY 1, 2
), calendar AS (
    SELECT dataset,
        unnest(
            generate_series(min(load_date), (SELECT max(load_date) FROM loaded), INTERVAL 1 DAY)
        )::DATE AS load_date
    FROM loaded
    GROUP BY dataset
), compared AS (
    SELECT dataset, load_date, coalesce(row_count, 0) AS row_count,
        (
            SELECT median(earlier.row_count) FROM loaded AS earlier
            WHERE earlier.dataset = calendar.dataset
                AND calendar.load_date - earlier.load_date BETWEEN 1 AND 28
        ) AS usual_rows
    FROM calendar
    LEFT JOIN loaded USING (dataset, load_date)
)
SELECT *,
    CASE
        WHEN row_count = 0 THEN 'missing'
        WHEN row_count * 3 < usual_rows THEN 'low'
        WHEN row_count > usual_rows * 3 THEN 'high'
        ELSE 'ok'
    END AS status
FROM compared
