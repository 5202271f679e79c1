WITH openings AS (
    SELECT *
    FROM member_loads
    WHERE member_id IS NOT NULL
    QUALIFY (name, age, gender, city, join_date, member_status, income_bracket) IS DISTINCT FROM
        lag((name, age, gender, city, join_date, member_status, income_bracket))
            OVER (PARTITION BY member_id ORDER BY load_time)
)
SELECT member_id, (row_number() OVER in_time)::INT AS version, * EXCLUDE (member_id, load_time),
    load_time AS valid_from, lead(load_time) OVER in_time AS valid_to,
    valid_to IS NULL AS is_current
FROM openings
WINDOW in_time AS (PARTITION BY member_id ORDER BY load_time)
