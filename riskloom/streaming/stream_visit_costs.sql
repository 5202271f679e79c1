-- uses: members
SELECT date_trunc('month', visit_date)::DATE AS month_start, gender, income_bracket,
    count(*) AS visits, count(*) FILTER (is_emergency = 1) AS emergency_visits,
    count(*) FILTER (billed_amt >= 20000) AS high_cost_visits,
    coalesce(round(fsum(billed_amt), 2), 0) AS total_billed
FROM visit_loads
LEFT JOIN members USING (member_id)
GROUP BY ALL
