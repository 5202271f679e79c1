-- uses: scored_members
SELECT member_id, risk_score, rank() OVER (ORDER BY risk_score DESC) AS risk_rank,
    100 * (rank() OVER (ORDER BY risk_score) - 1) / count(*) OVER () AS percentile,
    (1 + 10 * (rank() OVER (ORDER BY risk_score) - 1) // count(*) OVER ())::INT AS decile
FROM scored_members
