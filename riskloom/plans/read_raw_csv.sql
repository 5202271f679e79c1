-- uses: csv_lines
SELECT dataset, file_path, cells[1] AS member_id, cells[2] AS name,
    if(regexp_full_match(cells[3], '[+-]?\d+'), try_cast(cells[3] AS INT), NULL) AS age,
    cells[4] AS gender, cells[5] AS city, cells[6] AS join_date, cells[7] AS member_status,
    cells[8] AS income_bracket
FROM csv_lines
WHERE dataset = 'members' AND line > 1
UNION ALL BY NAME
SELECT dataset, file_path, cells[1] AS visit_id, cells[2] AS member_id, cells[3] AS date,
    cells[4] AS diagnosis, cells[5] AS billed_amt, cells[6] AS paid_amt, cells[7] AS provider,
    cells[8] AS is_emergency, cells[9] AS claim_status
FROM csv_lines
WHERE dataset = 'visits' AND line > 1
UNION ALL BY NAME
SELECT dataset, file_path, cells[1] AS txn_id, cells[2] AS member_id, cells[3] AS txn_date,
    cells[4] AS category, cells[5] AS amount, cells[6] AS payment_method, cells[7] AS merchant,
    cells[8] AS is_international
FROM csv_lines
WHERE dataset = 'transactions' AND line > 1
