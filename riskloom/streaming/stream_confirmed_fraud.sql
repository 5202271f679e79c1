SELECT txn_id, member_id, merchant, amount, load_time, reviewed_at
FROM txn_loads
JOIN fraud_reviews USING (txn_id)
WHERE is_fraud = 1 AND reviewed_at BETWEEN load_time AND load_time + INTERVAL 720 HOUR
