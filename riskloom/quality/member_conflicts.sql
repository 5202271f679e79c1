-- uses: parsed_members, clean_members
WITH delivered AS (
    FROM (SELECT member_id, COLUMNS(* EXCLUDE (member_id))::TEXT FROM parsed_members)
    UNPIVOT INCLUDE NULLS (
        dropped_value FOR attribute IN (COLUMNS(* EXCLUDE (member_id, delivery)))
    )
    WHERE delivery = 'cells'
), kept AS (
    FROM (SELECT member_id, COLUMNS(* EXCLUDE (member_id))::TEXT FROM clean_members)
    UNPIVOT INCLUDE NULLS (kept_value FOR attribute IN (COLUMNS(* EXCLUDE (member_id))))
)
SELECT member_id, attribute, kept_value, dropped_value, count(*) AS row_count
FROM delivered
JOIN kept USING (member_id, attribute)
WHERE kept_value IS DISTINCT FROM dropped_value
GROUP BY ALL
