-- uses: risk_level
WITH plain AS (
    SELECT member_id, round(fsum(amount), 2) AS spent FROM txn_loads GROUP BY member_id
), compared AS (
    SELECT member_id, total_transactions, total_visits, spent AS total_spent,
        inflated.total_spent AS inflated_spent,
        if(
            spent > 80000 OR total_visits > 10,
            'HIGH',
            if(spent BETWEEN 10000 AND 50000, 'MEDIUM', 'LOW')
        ) AS risk_level,
        inflated.risk_level AS inflated_level
    FROM risk_level AS inflated
    LEFT JOIN plain USING (member_id)
)
SELECT *, risk_level <> inflated_level AS level_changed FROM compared
