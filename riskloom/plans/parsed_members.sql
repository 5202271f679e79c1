-- uses: parsed_rows
-- Every member row of each delivery, standardized.
SELECT delivery, member_id, name, age,
    CASE gender
        WHEN 'Male' THEN 'M' WHEN 'Female' THEN 'F' WHEN 'Other' THEN 'O'
        ELSE coalesce(gender, 'U')
    END AS gender,
    city, join_date, coalesce(member_status, 'Active') AS member_status,
    coalesce(income_bracket, 'Unknown') AS income_bracket
FROM parsed_rows
WHERE dataset = 'members'
