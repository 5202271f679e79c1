-- The latest version of each visit. DuckDB sorts nulls last.
SELECT *
FROM visit_loads
WHERE visit_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY visit_id
    ORDER BY load_time DESC, member_id, visit_date, diagnosis, billed_amt, paid_amt, provider,
        is_emergency, claim_status
) = 1
