SELECT e.member_id, visit_date, count(*) FILTER (txn_date < visit_date) AS txns_before,
    coalesce(round(fsum(amount) FILTER (txn_date < visit_date), 2), 0) AS spent_before,
    count(*) FILTER (txn_date > visit_date) AS txns_after,
    coalesce(round(fsum(amount) FILTER (txn_date > visit_date), 2), 0) AS spent_after
FROM (SELECT DISTINCT member_id, visit_date FROM visit_loads WHERE is_emergency = 1) AS e
LEFT JOIN txn_loads AS t
    ON t.member_id = e.member_id AND txn_date BETWEEN visit_date - 30 AND visit_date + 30
GROUP BY 1, 2
