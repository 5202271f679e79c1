-- The latest verdict on each reviewed payment; fraud wins a tie.
SELECT txn_id, is_fraud AS label
FROM fraud_reviews
WHERE is_fraud IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY reviewed_at DESC, is_fraud DESC) = 1
