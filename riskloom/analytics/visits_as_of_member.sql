SELECT visit_id, v.member_id, visit_date, billed_amt, age, gender, income_bracket, member_status,
    m.load_time AS member_load_time
FROM visit_loads AS v
ASOF LEFT JOIN member_loads AS m
    ON m.member_id = v.member_id AND m.load_time < v.visit_date + INTERVAL 1 DAY
