-- uses: scored_members
SELECT city,
    (row_number() OVER (PARTITION BY city ORDER BY risk_score DESC, member_id))::INT AS position,
    member_id, risk_score, visit_points, payment_points
FROM scored_members
QUALIFY position <= 10
