-- uses: parsed_rows, cleaned_members
-- The cleaned visits of each delivery.
SELECT delivery, member_id, visit_id, date, diagnosis, billed_amt, paid_amt, provider, is_emergency,
    claim_status, visit_date, billed_amt - paid_amt AS bill_gap,
    if(billed_amt >= 20000, 1, 0) AS is_high_cost, m.age, m.gender, m.income_bracket,
    year(visit_date)::INT AS year, month(visit_date)::INT AS month
FROM parsed_rows
LEFT JOIN cleaned_members AS m USING (delivery, member_id)
WHERE dataset = 'visits' AND member_id IS NOT NULL AND visit_date IS NOT NULL
