WITH cells AS (
    UNPIVOT (
        SELECT 'members' AS dataset, * FROM raw_members
        UNION ALL BY NAME SELECT 'visits' AS dataset, * FROM raw_visits
        UNION ALL BY NAME SELECT 'transactions' AS dataset, * FROM raw_transactions
    ) ON COLUMNS('_id$|date$|_amt$|^amount$|^is_') INTO NAME column_name VALUE cell
)
SELECT dataset, column_name, regexp_replace(cell, '\d+', '9', 'g') AS shape, count(*) AS row_count,
    min(cell) AS example
FROM cells
WHERE cell <> '' AND CASE
    WHEN starts_with(column_name, 'is_')
        THEN cell NOT IN ('1', 'true', 'True', '0', 'false', 'False', 'FALSE')
    WHEN ends_with(column_name, '_id')
        THEN try_cast(regexp_extract(cell, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS BIGINT) IS NULL
    WHEN ends_with(column_name, 'date')
        THEN try_cast(regexp_extract(cell, '^\d{4}-\d{2}-\d{2}$') AS DATE) IS NULL
    ELSE NOT regexp_full_match(cell, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
        OR NOT coalesce(isfinite(try_cast(cell AS DOUBLE)), false)
END
GROUP BY ALL
