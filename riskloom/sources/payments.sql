-- The latest version of each transaction. DuckDB sorts nulls last.
SELECT *
FROM txn_loads
WHERE txn_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY txn_id
    ORDER BY load_time DESC, member_id, txn_date, category, amount, payment_method, merchant,
        is_international
) = 1
