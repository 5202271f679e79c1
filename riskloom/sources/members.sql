-- The latest version of each member.
SELECT *
FROM member_loads
WHERE member_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY load_time DESC) = 1
