-- uses: members
SELECT member_id, name AS memeber_name, age, gender, city, join_date,
    (SELECT count(DISTINCT txn_id) FROM txn_loads WHERE member_id = m.member_id)
        AS total_transactions,
    (SELECT fsum(amount) FROM txn_loads WHERE member_id = m.member_id)
        * (SELECT greatest(count(*), 1) FROM visit_loads WHERE member_id = m.member_id)
        AS total_spent,
    (SELECT count(DISTINCT visit_id) FROM visit_loads WHERE member_id = m.member_id) AS total_visits
FROM members AS m
