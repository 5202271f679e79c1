WITH versions AS (
    SELECT txn_id, member_id, load_time,
        if(amount >= 5000, 3, 0) + if(is_international = 1, 2, 0)
            + if(lower(merchant) IN ('fraud', 'suspect', 'unknown'), 3, 0) AS points
    FROM txn_loads
    WHERE txn_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY txn_id, load_time
        ORDER BY member_id, txn_date, category, amount, payment_method, merchant, is_international
    ) = 1
), steps AS (
    SELECT *, lag(member_id) OVER history AS old_member, lag(points) OVER history AS old_points
    FROM versions
    WINDOW history AS (PARTITION BY txn_id ORDER BY load_time)
), entries (member_id, load_time, visited, added, corrected, moved) AS (
    SELECT member_id, load_time, if(billed_amt >= 20000, 5, 0) + if(is_emergency = 1, 4, 0), 0, 0, 0
    FROM visit_loads
    UNION ALL
    SELECT member_id, load_time, 0, if(old_member IS NULL, points, 0),
        if(old_member = member_id, points - old_points, 0), if(old_member <> member_id, points, 0)
    FROM steps
    UNION ALL
    SELECT old_member, load_time, 0, 0, 0, -old_points FROM steps WHERE old_member <> member_id
), loads AS (
    SELECT member_id, load_time, sum(visited)::BIGINT AS visit_points,
        sum(added)::BIGINT AS new_txn_points, sum(corrected)::BIGINT AS corrected_points,
        sum(moved)::BIGINT AS moved_points
    FROM entries
    GROUP BY ALL
)
SELECT *,
    sum(visit_points + new_txn_points + corrected_points + moved_points) OVER (
        PARTITION BY member_id ORDER BY load_time
    )::BIGINT AS risk_score
FROM loads
WHERE visit_points <> 0 OR new_txn_points <> 0 OR corrected_points <> 0 OR moved_points <> 0
