-- uses: scored_members, claims, payments
WITH counted AS (
    SELECT member_id, if(billed_amt >= 20000, 5, 0) + if(is_emergency = 1, 4, 0) AS points
    FROM claims
    UNION ALL
    SELECT member_id, if(amount >= 5000, 3, 0) + if(is_international = 1, 2, 0)
        + if(lower(merchant) IN ('fraud', 'suspect', 'unknown'), 3, 0)
    FROM payments
    UNION ALL
    SELECT member_id, points FROM member_events WHERE event_id IS NULL
)
SELECT member_id, risk_score, coalesce(sum(points), 0)::BIGINT AS exact_score,
    risk_score - exact_score AS surplus_points
FROM scored_members
LEFT JOIN counted USING (member_id)
GROUP BY member_id, risk_score
