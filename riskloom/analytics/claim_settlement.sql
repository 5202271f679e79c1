WITH pending AS (
    SELECT visit_id, min(load_time) AS pending_since
    FROM visit_loads
    WHERE visit_id IS NOT NULL AND claim_status = 'Pending'
    GROUP BY visit_id
)
SELECT p.*, v.load_time AS settled_at, coalesce(v.claim_status, 'Open') AS outcome,
    (
        coalesce(v.load_time, (SELECT max(load_time) FROM visit_loads))::DATE - pending_since::DATE
    )::INT AS days_open
FROM pending AS p
LEFT JOIN visit_loads AS v
    ON v.visit_id = p.visit_id AND v.load_time > pending_since
    AND v.claim_status IN ('Paid', 'Denied')
QUALIFY row_number() OVER (PARTITION BY p.visit_id ORDER BY v.load_time, v.claim_status) = 1
