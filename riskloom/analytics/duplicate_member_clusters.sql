-- uses: members
-- Names are one edit apart if cutting the same position out of both, or out of the longer one,
-- makes them equal. DuckDB's own edit distance counts bytes, not characters.
WITH RECURSIVE named AS (
    SELECT * REPLACE (replace(lower(name), ' ', '') AS name)
    FROM members
    WHERE replace(name, ' ', '') <> ''
), candidates (one, two, longer, shorter) AS (
    SELECT a.member_id, b.member_id, a.name, b.name
    FROM named AS a JOIN named AS b USING (age, city)
    UNION ALL
    SELECT a.member_id, b.member_id, a.name, b.name
    FROM named AS a JOIN named AS b USING (age, join_date)
    UNION ALL
    SELECT a.member_id, b.member_id, a.name, b.name
    FROM named AS a JOIN named AS b USING (city, join_date)
), matches AS (
    SELECT unnest([one, two]) AS here, unnest([two, one]) AS there
    FROM candidates
    WHERE one <> two AND length(longer) - length(shorter) IN (0, 1) AND list_bool_or(
        list_transform(
            range(length(longer)),
            lambda i: longer[:i] || longer[i + 2:] IN (shorter, shorter[:i] || shorter[i + 2:])
        )
    )
), reachable (member_id, other) AS (
    SELECT member_id, member_id FROM members
    UNION
    SELECT member_id, there FROM reachable JOIN matches ON here = other
)
SELECT member_id, min(other) AS person_id, count(*) AS records FROM reachable GROUP BY member_id
