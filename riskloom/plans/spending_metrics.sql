-- uses: payments
SELECT member_id, count(*) AS total_transactions, round(fsum(amount), 2) AS total_amount,
    count(*) FILTER (amount >= 5000) AS large_txn_count,
    count(*) FILTER (is_international = 1) AS international_txn_count,
    count(*) FILTER (
        lower(merchant) IN ('fraud', 'suspect', 'unknown')
    ) AS suspicious_merchant_txn_count
FROM payments
GROUP BY member_id
