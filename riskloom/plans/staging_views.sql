-- uses: stg_members, stg_visits, stg_transactions
WITH layouts (view_name, layout) AS (
    VALUES
        ('stg_members', [
            'member_id bigint', 'name string', 'age int', 'gender string', 'city string',
            'join_date date', 'member_status string', 'income_bracket string',
            'load_time timestamp_ntz'
        ]),
        ('stg_transactions', [
            'txn_id bigint', 'member_id bigint', 'txn_date date', 'category string',
            'amount double', 'payment_method string', 'merchant string', 'is_international int',
            'is_large_txn int', 'load_time timestamp_ntz'
        ]),
        ('stg_visits', [
            'visit_id bigint', 'member_id bigint', 'visit_date string', 'diagnosis string',
            'billed_amt double', 'paid_amt double', 'provider string', 'is_emergency int',
            'claim_status string', 'bill_gap double', 'is_high_cost int', 'load_time timestamp_ntz'
        ])
), declared AS (
    SELECT view_name, generate_subscripts(layout, 1)::INT AS position,
        split_part(unnest(layout), ' ', 1) AS column_name,
        split_part(unnest(layout), ' ', 2) AS data_type
    FROM layouts
), cells AS (
    FROM (
        SELECT 'stg_members' AS view_name, COLUMNS(*)::TEXT FROM stg_members
        UNION ALL BY NAME SELECT 'stg_visits' AS view_name, COLUMNS(*)::TEXT FROM stg_visits
        UNION ALL BY NAME
        SELECT 'stg_transactions' AS view_name, COLUMNS(*)::TEXT FROM stg_transactions
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (view_name))))
)
SELECT view_name, column_name, position, data_type, count(cells.view_name) AS row_count,
    count(cell) AS filled_rows,
    if(data_type IN ('int', 'double'), coalesce(fsum(try_cast(cell AS DOUBLE)), 0), NULL) AS total
FROM declared
LEFT JOIN cells USING (view_name, column_name)
GROUP BY view_name, column_name, position, data_type
