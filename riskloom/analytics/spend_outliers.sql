SELECT txn_id, member_id, txn_date, amount, count(*) OVER baseline AS baseline_rows,
    avg(amount) OVER baseline AS baseline_mean, stddev_samp(amount) OVER baseline AS baseline_sd,
    (amount - baseline_mean) / baseline_sd AS z_score
FROM txn_loads
WHERE amount > 0
WINDOW baseline AS (
    PARTITION BY member_id ORDER BY txn_date
    RANGE BETWEEN INTERVAL 180 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
)
QUALIFY baseline_rows >= 5 AND min(amount) OVER baseline < max(amount) OVER baseline AND z_score > 3
