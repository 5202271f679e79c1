-- The non-blank lines of the raw zone's files, numbered within their file and split into cells.
SELECT lower(split_part(file_path, '/', 2)) AS dataset, file_path,
    row_number() OVER (PARTITION BY file_path ORDER BY line_no) AS line,
    list_transform(
        regexp_extract_all(
            if(line = 1, ltrim(line_text, chr(65279)), line_text) || ',', '("[^"]*"|[^,]*),', 1
        ),
        lambda cell: nullif(regexp_replace(cell, '^"(.*)"$', '\1'), '')
    ) AS cells
FROM raw_lines
WHERE regexp_full_match(file_path, 'raw/(Members|Visits|Transactions)/[^/]*\.csv')
    AND trim(line_text, ' ') <> ''
