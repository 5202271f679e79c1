SELECT * EXCLUDE (load_time) REPLACE (visit_date::TEXT AS visit_date),
    billed_amt - paid_amt AS bill_gap, if(billed_amt >= 20000, 1, 0) AS is_high_cost, load_time
FROM visit_loads
