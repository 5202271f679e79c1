-- uses: members, payments, cleaned_members, cleaned_visits, cleaned_transactions
-- The risk fact after four kinds of build: from all loaded rows ('full'), from merged loads
-- ('merged'), from the delivered files alone ('first day'), and with the delivered cells merged in
-- on top of the loads ('next day').
WITH new_members AS (
    SELECT * FROM cleaned_members WHERE delivery = 'cells' AND member_id IS NOT NULL
), new_payments AS (
    SELECT *
    FROM cleaned_transactions
    WHERE delivery = 'cells' AND txn_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY txn_id
        ORDER BY member_id, txn_date, category, amount, payment_method, merchant, is_international
    ) = 1
), people AS (
    SELECT unnest(['full', 'merged']) AS build, * FROM members
    UNION ALL BY NAME
    SELECT 'first day' AS build, * FROM cleaned_members
    WHERE delivery = 'files' AND member_id IS NOT NULL
    UNION ALL BY NAME SELECT 'next day' AS build, * FROM new_members
    UNION ALL BY NAME
    SELECT 'next day' AS build, * FROM members ANTI JOIN new_members USING (member_id)
), activity AS (
    SELECT unnest(['full', 'merged']) AS build, * FROM visit_loads
    UNION ALL BY NAME
    SELECT if(delivery = 'files', 'first day', 'next day') AS build, * FROM cleaned_visits
    UNION ALL BY NAME SELECT 'full' AS build, * FROM txn_loads
    UNION ALL BY NAME SELECT 'merged' AS build, * FROM payments
    UNION ALL BY NAME
    SELECT 'first day' AS build, * FROM cleaned_transactions WHERE delivery = 'files'
    UNION ALL BY NAME SELECT 'next day' AS build, * FROM new_payments
    UNION ALL BY NAME
    SELECT 'next day' AS build, * FROM payments ANTI JOIN new_payments USING (txn_id)
)
SELECT build, member_id, p.name, p.age, p.gender, p.city, p.income_bracket,
    year(p.join_date)::INT AS join_year,
    count(visit_date) AS total_visits,
    coalesce(fsum(billed_amt), 0) AS total_billed,
    coalesce(fsum(paid_amt), 0) AS total_paid,
    count(*) FILTER (is_emergency = 1) AS emergency_visits,
    count(*) FILTER (billed_amt >= 20000) AS high_cost_visits,
    count(txn_date) AS total_transactions,
    coalesce(fsum(amount), 0) AS total_amount,
    count(*) FILTER (amount >= 5000) AS large_txn_count,
    count(*) FILTER (is_international = 1) AS international_txn_count,
    count(*) FILTER (
        lower(merchant) IN ('fraud', 'suspect', 'unknown')
    ) AS suspicious_merchant_txn_count,
    5 * high_cost_visits + 4 * emergency_visits + 3 * large_txn_count
        + 3 * suspicious_merchant_txn_count + 2 * international_txn_count AS risk_score
FROM people AS p
LEFT JOIN activity USING (build, member_id)
GROUP BY build, member_id, p.name, p.age, p.gender, p.city, p.income_bracket, p.join_date
