-- uses: parsed_rows
-- The cleaned transactions of each delivery.
SELECT delivery, txn_id, member_id, txn_date, category, amount, payment_method, merchant,
    is_international, if(amount >= 5000, 1, 0) AS is_large_txn,
    if(regexp_matches(lower(merchant), 'fraud|suspect|unknown'), 1, 0) AS merchant_flag,
    year(txn_date)::INT AS year, month(txn_date)::INT AS month
FROM parsed_rows
WHERE dataset = 'transactions' AND member_id IS NOT NULL AND txn_date IS NOT NULL
