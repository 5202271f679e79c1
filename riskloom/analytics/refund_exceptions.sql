-- uses: payments
WITH refunds AS (
    SELECT * EXCLUDE (load_time)
    FROM refund_loads
    QUALIFY row_number() OVER (
        PARTITION BY refund_id
        ORDER BY load_time DESC, original_txn_id, member_id, refund_date, amount, merchant
    ) = 1
), named AS (
    SELECT *,
        round(fsum(amount) OVER (PARTITION BY original_txn_id ORDER BY refund_date), 2) AS returned
    FROM refunds
    WHERE original_txn_id IS NOT NULL AND amount > 0
)
SELECT r.* EXCLUDE (returned),
    CASE
        WHEN p.txn_id IS NULL THEN 'unknown_payment'
        WHEN p.member_id <> r.member_id THEN 'other_member'
        WHEN refund_date < txn_date THEN 'before_payment'
        WHEN returned > coalesce(p.amount, 0) THEN 'exceeds_payment'
    END AS reason,
    p.amount AS paid, returned
FROM named AS r
LEFT JOIN payments AS p ON p.txn_id = r.original_txn_id
WHERE reason IS NOT NULL
