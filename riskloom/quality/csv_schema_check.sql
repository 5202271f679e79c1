-- uses: csv_lines
WITH layouts (folder, expected) AS (
    VALUES
        ('Members', [
            'member_id', 'name', 'age', 'gender', 'city', 'join_date', 'member_status',
            'income_bracket'
        ]),
        ('Visits', [
            'visit_id', 'member_id', 'date', 'diagnosis', 'billed_amt', 'paid_amt', 'provider',
            'is_emergency', 'claim_status'
        ]),
        ('Transactions', [
            'txn_id', 'member_id', 'txn_date', 'category', 'amount', 'payment_method', 'merchant',
            'is_international'
        ])
), files AS (
    SELECT DISTINCT file_path, regexp_extract(file_path, '^raw/(\w+)/[^/]*\.csv$', 1) AS folder
    FROM raw_lines
), checked AS (
    SELECT file_path, lower(folder) AS dataset, expected,
        list_transform(
            any_value(cells) FILTER (line = 1), lambda cell: lower(trim(coalesce(cell, ''), ' "'))
        ) AS header,
        count(*) FILTER (line > 1) AS data_lines,
        count(*) FILTER (line > 1 AND len(cells) < len(expected)) AS short_lines,
        count(*) FILTER (line > 1 AND len(cells) > len(expected)) AS long_lines
    FROM files
    JOIN layouts USING (folder)
    LEFT JOIN csv_lines USING (file_path)
    GROUP BY file_path, folder, expected
)
SELECT file_path, dataset,
    CASE
        WHEN dataset IS NULL THEN 'ignored'
        WHEN header = expected THEN 'ok'
        WHEN list_sort(header) = list_sort(expected) THEN 'reordered'
        ELSE 'mismatch'
    END AS status,
    data_lines, short_lines, long_lines
FROM files
LEFT JOIN checked USING (file_path)
