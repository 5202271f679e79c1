-- uses: parsed_rows, clean_members, clean_visits, clean_transactions
WITH layers AS (
    SELECT 'parsed' AS layer, * FROM parsed_rows WHERE delivery = 'cells'
    UNION ALL BY NAME SELECT 'cleaned' AS layer, 'members' AS dataset, * FROM clean_members
    UNION ALL BY NAME SELECT 'cleaned' AS layer, 'visits' AS dataset, * FROM clean_visits
    UNION ALL BY NAME
    SELECT 'cleaned' AS layer, 'transactions' AS dataset, * FROM clean_transactions
), counts AS (
    SELECT layer, dataset, column_name, cell, count(*) AS n
    FROM (SELECT layer, dataset, COLUMNS('_id$|^join_date$')::TEXT FROM layers)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (member_id, visit_id, txn_id, join_date))
    GROUP BY ALL
), tests AS (
    SELECT unnest(['parsed', 'cleaned']) AS layer, *
    FROM (
        VALUES ('members', 'member_id', 'unique'), ('members', 'member_id', 'not_null'),
            ('members', 'join_date', 'not_null'), ('transactions', 'txn_id', 'not_null'),
            ('transactions', 'member_id', 'not_null'), ('visits', 'visit_id', 'not_null'),
            ('visits', 'member_id', 'not_null')
    ) AS declared (dataset, column_name, test_name)
)
SELECT layer, dataset, column_name, test_name, coalesce(sum(n), 0)::BIGINT AS rows_checked,
    if(
        test_name = 'unique', count(cell) FILTER (n > 1), coalesce(sum(n) FILTER (cell IS NULL), 0)
    )::BIGINT AS failures,
    if(failures = 0, 'pass', 'fail') AS status
FROM tests
LEFT JOIN counts USING (layer, dataset, column_name)
GROUP BY layer, dataset, column_name, test_name
