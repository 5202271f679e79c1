-- Every visit and transaction row with the risk points that it earns.
SELECT 'visits' AS dataset, visit_id AS event_id, member_id, visit_date AS day,
    billed_amt AS amount, load_time,
    if(billed_amt >= 20000, 5, 0) + if(is_emergency = 1, 4, 0) AS points
FROM visit_loads
UNION ALL
SELECT 'transactions', txn_id, member_id, txn_date, amount, load_time,
    if(amount >= 5000, 3, 0) + if(lower(merchant) IN ('fraud', 'suspect', 'unknown'), 3, 0)
        + if(is_international = 1, 2, 0)
FROM txn_loads
