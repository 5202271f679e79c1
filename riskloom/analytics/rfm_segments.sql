WITH measured AS (
    SELECT member_id, (DATE '2026-01-01' - max(txn_date))::INT AS recency_days,
        count(*) AS frequency, round(fsum(amount), 2) AS monetary
    FROM txn_loads
    WHERE txn_date < '2026-01-01' AND amount > 0
    GROUP BY member_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score,
    concat(r_score, f_score, m_score) AS segment
FROM measured
