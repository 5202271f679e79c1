-- uses: payments
SELECT * EXCLUDE (load_time), if(amount >= 5000, 1, 0) AS is_large_txn,
    load_time AS source_load_time, year(txn_date)::INT AS year, month(txn_date)::INT AS month,
    if(lower(merchant) IN ('fraud', 'suspect', 'unknown'), 1, 0) AS merchant_flag
FROM payments
