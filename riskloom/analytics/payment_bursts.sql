-- uses: payments
SELECT d.member_id, d.txn_date, count(*) FILTER (d.txn_date - p.txn_date <= 6) AS week_payments,
    count(*) FILTER (d.txn_date - p.txn_date > 6) AS prior_payments,
    coalesce(round(fsum(amount) FILTER (d.txn_date - p.txn_date <= 6), 2), 0) AS week_amount
FROM (SELECT DISTINCT member_id, txn_date FROM payments) AS d
JOIN payments AS p
    ON p.member_id = d.member_id AND p.txn_date BETWEEN d.txn_date - 34 AND d.txn_date
GROUP BY 1, 2
HAVING week_payments >= 5 AND week_payments > prior_payments
