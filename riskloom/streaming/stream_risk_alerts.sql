-- uses: member_events
WITH running AS (
    SELECT member_id, load_time,
        coalesce(round(sum(amount) FILTER (dataset = 'transactions') OVER so_far, 2), 0) AS spent,
        count(DISTINCT event_id) FILTER (dataset = 'visits') OVER so_far AS visits
    FROM member_events
    WINDOW so_far AS (PARTITION BY member_id ORDER BY load_time)
)
SELECT member_id, load_time AS alert_time,
    if(spent > 80000, if(visits > 10, 'both', 'spending'), 'visits') AS reason, spent, visits
FROM running
WHERE spent > 80000 OR visits > 10
QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY load_time) = 1
