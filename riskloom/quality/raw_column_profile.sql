WITH cells AS (
    SELECT 'raw_members' AS table_name, *
    FROM (SELECT COLUMNS(*)::TEXT FROM raw_members)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_visits', *
    FROM raw_visits UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_transactions', *
    FROM raw_transactions UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), counted AS (
    SELECT *, count(cell) OVER (PARTITION BY table_name, column_name, cell) AS n FROM cells
), declared AS (
    SELECT 'raw_members' AS table_name, column_name FROM (DESCRIBE raw_members)
    UNION ALL SELECT 'raw_visits', column_name FROM (DESCRIBE raw_visits)
    UNION ALL SELECT 'raw_transactions', column_name FROM (DESCRIBE raw_transactions)
)
SELECT table_name, column_name, count(n) AS row_count, count(n) - count(cell) AS null_rows,
    count(*) FILTER (cell = '') AS empty_rows,
    count(*) FILTER (cell LIKE ' %' OR cell LIKE '% ') AS padded_rows,
    count(DISTINCT cell) AS distinct_values, max(length(cell))::INT AS max_length,
    first(cell ORDER BY n DESC, cell) AS top_value, nullif(max(n), 0) AS top_count
FROM declared
LEFT JOIN counted USING (table_name, column_name)
GROUP BY table_name, column_name
