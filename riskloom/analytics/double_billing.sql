-- uses: claims
SELECT visit_id, min(visit_id) OVER treatment AS original_visit_id, member_id, visit_date, provider,
    billed_amt, paid_amt, count(*) OVER treatment AS times_billed
FROM claims
WHERE provider IS NOT NULL AND diagnosis IS NOT NULL AND billed_amt > 0
WINDOW treatment AS (PARTITION BY member_id, visit_date, provider, diagnosis, billed_amt)
QUALIFY visit_id <> original_visit_id
