SELECT merchant, lower(merchant) IN ('fraud', 'suspect', 'unknown') AS exact_match,
    count(*) AS txn_rows, count(DISTINCT member_id) AS members,
    coalesce(round(fsum(amount), 2), 0) AS total_amount,
    if(exact_match, 0, 3 * txn_rows) AS missed_points
FROM txn_loads
WHERE regexp_matches(lower(merchant), 'fraud|suspect|unknown')
GROUP BY merchant
