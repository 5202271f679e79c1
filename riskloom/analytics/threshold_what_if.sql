-- uses: member_events
WITH tried AS (
    SELECT *, unnest([50, 75, 90, 100, 110, 125, 150, 200]) AS percent
    FROM (VALUES ('high_cost', 'visits', 20000, 5), ('large_payment', 'transactions', 5000, 3))
        AS rules (rule, dataset, current, weight)
), marked AS (
    SELECT rule, percent, weight, member_id, current * percent / 100 AS threshold,
        if(amount >= threshold, 1, 0) AS flagged, if(amount >= current, 1, 0) AS today
    FROM tried
    LEFT JOIN member_events USING (dataset)
)
SELECT rule, percent, threshold, sum(flagged)::BIGINT AS flagged_rows,
    count(DISTINCT member_id) FILTER (flagged = 1) AS flagged_members,
    count(DISTINCT member_id) FILTER (flagged <> today) AS members_changed,
    sum((flagged - today) * weight)::BIGINT AS points_change
FROM marked
GROUP BY rule, percent, threshold
