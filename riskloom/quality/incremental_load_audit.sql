-- uses: member_events
WITH keyed AS (
    SELECT dataset, event_id AS id, load_time FROM member_events
    UNION ALL
    SELECT 'members', member_id, load_time FROM member_loads
), loads AS (
    SELECT dataset, load_time, count(*) AS row_count, count(*) - count(id) AS null_key_rows,
        count(DISTINCT id) FILTER (load_time = first_load) AS inserted,
        count(DISTINCT id) FILTER (load_time > first_load) AS replaced
    FROM (SELECT *, min(load_time) OVER (PARTITION BY dataset, id) AS first_load FROM keyed)
    GROUP BY dataset, load_time
)
SELECT dataset, load_time,
    (
        SELECT coalesce(max(load_time), TIMESTAMP '1900-01-01')
        FROM loads
        WHERE dataset = l.dataset AND load_time < l.load_time AND inserted + replaced > 0
    ) AS previous_mark,
    row_count, null_key_rows, inserted, replaced,
    (sum(inserted) OVER (PARTITION BY dataset ORDER BY load_time))::BIGINT AS target_rows
FROM loads AS l
