WITH cells AS (
    FROM (
        SELECT member_id, load_time, COLUMNS(* EXCLUDE (member_id, load_time))::TEXT
        FROM member_loads
        WHERE member_id IS NOT NULL
    ) UNPIVOT INCLUDE NULLS (new_value FOR attribute IN (COLUMNS(* EXCLUDE (member_id, load_time))))
)
SELECT member_id, load_time, attribute, 'update' AS change_type,
    lag(new_value) OVER in_time AS old_value, new_value
FROM cells
WINDOW in_time AS (PARTITION BY member_id, attribute ORDER BY load_time)
QUALIFY row_number() OVER in_time > 1 AND old_value IS DISTINCT FROM new_value
UNION ALL
SELECT member_id, min(load_time), NULL, 'insert', NULL, NULL FROM cells GROUP BY member_id
