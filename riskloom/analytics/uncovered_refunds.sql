-- uses: payments
WITH refunds AS (
    SELECT member_id, merchant, txn_date, round(-fsum(amount), 2) AS refunded
    FROM payments
    WHERE amount < 0
    GROUP BY ALL
), found AS (
    SELECT r.*, round(fsum(p.amount), 2) AS balance, least(r.refunded, -balance) AS uncovered
    FROM refunds AS r
    JOIN payments AS p
        ON p.member_id = r.member_id AND p.merchant = r.merchant AND p.txn_date <= r.txn_date
    GROUP BY r.member_id, r.merchant, r.txn_date, r.refunded
    HAVING balance < 0
)
SELECT *, row_number() OVER largest_first AS rank,
    fsum(uncovered) OVER largest_first / fsum(uncovered) OVER () AS share_so_far
FROM found
WINDOW largest_first AS (ORDER BY uncovered DESC, member_id, merchant, txn_date)
