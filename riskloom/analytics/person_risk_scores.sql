-- uses: duplicate_member_clusters, scored_members
SELECT person_id, count(*) AS records, sum(risk_score)::BIGINT AS risk_score,
    max(risk_score) AS highest_record_score,
    (sum(risk_score) - max(risk_score))::BIGINT AS hidden_points
FROM duplicate_member_clusters
JOIN scored_members USING (member_id)
GROUP BY person_id
