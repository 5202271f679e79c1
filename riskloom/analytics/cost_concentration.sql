SELECT *, row_number() OVER by_cost AS position,
    row_number() OVER by_cost / count(*) OVER () AS member_share,
    sum(total_paid) OVER by_cost / nullif(sum(total_paid) OVER (), 0) AS cost_share
FROM (
    SELECT member_id, round(fsum(paid_amt), 2) AS total_paid
    FROM visit_loads
    WHERE paid_amt > 0
    GROUP BY member_id
)
WINDOW by_cost AS (ORDER BY total_paid DESC, member_id)
