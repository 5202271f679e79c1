-- uses: members, member_events
WITH member_years AS (
    SELECT member_id, unnest((SELECT list(DISTINCT year(day)::INT) FROM member_events)) AS year
    FROM members
), levels AS (
    SELECT y.member_id, y.year,
        coalesce(round(fsum(amount) FILTER (dataset = 'transactions'), 2), 0) AS spent,
        if(
            spent > 80000 OR count(DISTINCT event_id) FILTER (dataset = 'visits') > 10,
            'HIGH',
            if(spent BETWEEN 10000 AND 50000, 'MEDIUM', 'LOW')
        ) AS level
    FROM member_years AS y
    LEFT JOIN member_events AS e ON e.member_id = y.member_id AND year(e.day) = y.year
    GROUP BY y.member_id, y.year
)
SELECT a.year AS from_year, a.level AS from_level, b.level AS to_level, count(*) AS members,
    count(*) / sum(count(*)) OVER (PARTITION BY a.year, a.level) AS share
FROM levels AS a
JOIN levels AS b ON b.member_id = a.member_id AND b.year = a.year + 1
GROUP BY a.year, a.level, b.level
