-- uses: payments, fraud_labels
WITH judged AS (
    SELECT flag, label,
        coalesce(
            CASE flag
                WHEN 'large' THEN amount >= 5000
                WHEN 'international' THEN is_international = 1
                WHEN 'merchant_exact' THEN lower(merchant) IN ('fraud', 'suspect', 'unknown')
                ELSE regexp_matches(lower(merchant), 'fraud|suspect|unknown')
            END,
            false
        ) AS raised
    FROM (SELECT unnest(['large', 'international', 'merchant_exact', 'merchant_contains']) AS flag)
    LEFT JOIN (payments JOIN fraud_labels USING (txn_id)) ON true
)
SELECT flag, count(*) FILTER (raised AND label = 1) AS true_positives,
    count(*) FILTER (raised AND label = 0) AS false_positives,
    count(*) FILTER (NOT raised AND label = 1) AS false_negatives,
    count(*) FILTER (NOT raised AND label = 0) AS true_negatives,
    avg(label) FILTER (raised) AS precision_rate, avg(raised::INT) FILTER (label = 1) AS recall_rate
FROM judged
GROUP BY flag
