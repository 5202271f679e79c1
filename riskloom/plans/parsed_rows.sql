-- uses: read_raw_csv
-- Every row of both deliveries, the one given as cells and the one given as files, typed.
WITH delivered AS (
    SELECT 'files' AS delivery, * EXCLUDE (file_path) FROM read_raw_csv
    UNION ALL BY NAME SELECT 'cells' AS delivery, 'members' AS dataset, * FROM raw_members
    UNION ALL BY NAME SELECT 'cells' AS delivery, 'visits' AS dataset, * FROM raw_visits
    UNION ALL BY NAME SELECT 'cells' AS delivery, 'transactions' AS dataset, * FROM raw_transactions
)
SELECT delivery, dataset, age, trim(nullif(name, ''), ' ') AS name,
    nullif(COLUMNS('^(date|member_status|income_bracket)$'), ''),
    try_cast(
        regexp_extract(COLUMNS('_id$'), '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS BIGINT
    ),
    if(
        regexp_full_match(COLUMNS('_amt$|^amount$'), '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            AND isfinite(try_cast(COLUMNS('_amt$|^amount$') AS DOUBLE)),
        try_cast(COLUMNS('_amt$|^amount$') AS DOUBLE),
        NULL
    ),
    try_cast(regexp_extract(COLUMNS('_date$'), '^\d{4}-\d{2}-\d{2}$') AS DATE),
    if(COLUMNS('^is_') IN ('1', 'true', 'True'), 1, 0),
    array_to_string(
        list_transform(
            string_split(
                nullif(
                    COLUMNS([
                        'gender', 'city', 'diagnosis', 'provider', 'claim_status', 'category',
                        'payment_method', 'merchant'
                    ]),
                    ''
                ),
                ' '
            ),
            lambda word: upper(word[1]) || lower(word[2:])
        ),
        ' '
    )
FROM (SELECT *, date AS visit_date FROM delivered)
