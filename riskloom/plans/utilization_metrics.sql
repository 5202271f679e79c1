SELECT member_id, count(*) AS total_visits, round(fsum(billed_amt), 2) AS total_billed,
    round(fsum(paid_amt), 2) AS total_paid, round(fsum(billed_amt - paid_amt), 2) AS total_gap,
    count(*) FILTER (is_emergency = 1) AS emergency_visits,
    count(*) FILTER (billed_amt >= 20000) AS high_cost_visits
FROM visit_loads
GROUP BY member_id
