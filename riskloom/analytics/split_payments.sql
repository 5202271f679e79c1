-- uses: payments
SELECT member_id, merchant, txn_date, count(*) AS payments, round(fsum(amount), 2) AS total_amount,
    max(amount) AS largest_amount, min(txn_id) AS first_txn_id
FROM payments
WHERE merchant IS NOT NULL AND amount > 0 AND amount < 5000
GROUP BY member_id, merchant, txn_date
HAVING count(*) >= 2 AND total_amount >= 5000
