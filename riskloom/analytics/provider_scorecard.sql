-- uses: claims
SELECT provider, count(*) AS claims, count(DISTINCT member_id) AS members,
    coalesce(round(fsum(billed_amt), 2), 0) AS total_billed,
    coalesce(round(fsum(paid_amt), 2), 0) AS total_paid,
    coalesce(round(fsum(billed_amt - paid_amt), 2), 0) AS total_gap,
    avg(CASE claim_status WHEN 'Denied' THEN 1 WHEN 'Paid' THEN 0 END) AS denial_rate,
    avg(if(is_emergency = 1, 1, 0)) AS emergency_rate,
    count(*) FILTER (billed_amt >= 20000) AS high_cost_claims
FROM claims
GROUP BY provider
