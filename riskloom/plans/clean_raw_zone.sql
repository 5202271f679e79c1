-- uses: cleaned_members, cleaned_visits, cleaned_transactions
SELECT 'visits' AS dataset, year, month, count(*) AS row_count,
    count(DISTINCT member_id) AS member_count, coalesce(fsum(billed_amt), 0) AS total_amount,
    sum(is_high_cost)::BIGINT AS flagged_rows,
    count(*) FILTER (
        member_id IN (SELECT member_id FROM cleaned_members WHERE delivery = 'files')
    ) AS enriched_rows
FROM cleaned_visits
WHERE delivery = 'files'
GROUP BY year, month
UNION ALL
SELECT 'transactions', year, month, count(*), count(DISTINCT member_id), coalesce(fsum(amount), 0),
    sum(merchant_flag)::BIGINT, NULL
FROM cleaned_transactions
WHERE delivery = 'files'
GROUP BY year, month
UNION ALL
SELECT 'members', NULL, NULL, count(*), count(DISTINCT member_id), NULL, NULL, NULL
FROM cleaned_members
WHERE delivery = 'files'
