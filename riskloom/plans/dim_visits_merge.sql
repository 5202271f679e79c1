-- uses: claims
SELECT * EXCLUDE (load_time), billed_amt - paid_amt AS bill_gap,
    if(billed_amt >= 20000, 1, 0) AS is_high_cost, load_time AS source_load_time,
    year(visit_date)::INT AS year, month(visit_date)::INT AS month
FROM claims
