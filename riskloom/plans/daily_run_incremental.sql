-- uses: risk_facts
SELECT today.* EXCLUDE (build), before.risk_score AS previous_score
FROM risk_facts AS today
LEFT JOIN risk_facts AS before ON before.member_id = today.member_id AND before.build = 'merged'
WHERE today.build = 'next day'
