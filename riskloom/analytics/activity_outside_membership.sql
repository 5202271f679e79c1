-- uses: members, member_events
SELECT e.member_id, dataset,
    CASE
        WHEN day < latest.join_date THEN 'before_join'
        WHEN lower(trim(known.member_status, ' ')) = 'inactive' THEN 'inactive'
    END AS reason,
    count(*) AS row_count, coalesce(round(fsum(amount), 2), 0) AS total_amount,
    min(day) AS first_date, max(day) AS last_date
FROM member_events AS e
JOIN members AS latest ON latest.member_id = e.member_id
ASOF LEFT JOIN member_loads AS known
    ON known.member_id = e.member_id AND known.load_time < e.day + INTERVAL 1 DAY
WHERE reason IS NOT NULL
GROUP BY 1, 2, 3
