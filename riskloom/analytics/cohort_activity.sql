-- uses: members, member_events
WITH joiners AS (
    SELECT member_id, date_trunc('month', join_date)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM members
    WHERE join_date IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, day)::INT AS months_since, cohort_size,
    count(DISTINCT member_id) AS active_members, active_members / cohort_size AS active_share
FROM joiners
JOIN member_events USING (member_id)
WHERE day >= cohort_month
GROUP BY 1, 2, 3
