-- uses: member_profile
SELECT *,
    if(
        total_spent > 80000 OR total_visits > 10,
        'HIGH',
        if(total_spent BETWEEN 10000 AND 50000, 'MEDIUM', 'LOW')
    ) AS risk_level
FROM (SELECT * REPLACE (round(total_spent, 2) AS total_spent) FROM member_profile)
