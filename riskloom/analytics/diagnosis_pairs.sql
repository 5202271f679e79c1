WITH diagnosed AS (
    SELECT *, count(*) OVER (PARTITION BY diagnosis) AS members
    FROM (SELECT DISTINCT member_id, diagnosis FROM visit_loads WHERE diagnosis IS NOT NULL)
)
SELECT a.diagnosis AS diagnosis_a, b.diagnosis AS diagnosis_b, count(*) AS members_both,
    a.members AS members_a, b.members AS members_b,
    count(*) * (SELECT count(DISTINCT member_id) FROM diagnosed) / (a.members * b.members) AS lift
FROM diagnosed AS a
JOIN diagnosed AS b ON b.member_id = a.member_id AND a.diagnosis < b.diagnosis
GROUP BY a.diagnosis, b.diagnosis, a.members, b.members
HAVING count(*) >= 5
