-- uses: member_events
SELECT dataset, member_id, count(*) AS orphan_rows,
    coalesce(round(fsum(amount), 2), 0) AS orphan_amount, min(load_time) AS first_orphan_time,
    min(arrived) AS member_arrived, if(member_arrived IS NULL, 'missing', 'late') AS status
FROM member_events AS e
LEFT JOIN (SELECT member_id, min(load_time) AS arrived FROM member_loads GROUP BY member_id)
    USING (member_id)
WHERE NOT EXISTS (
    FROM member_loads AS m WHERE m.member_id = e.member_id AND m.load_time <= e.load_time
)
GROUP BY dataset, member_id
