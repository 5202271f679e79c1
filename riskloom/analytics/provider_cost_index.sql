WITH RECURSIVE priced AS (
    SELECT provider, diagnosis, billed_amt
    FROM visit_loads
    WHERE provider IS NOT NULL AND diagnosis IS NOT NULL AND billed_amt > 0
), fitted (iteration, provider, visits, total_billed, expected_billed, cost_index) AS (
    SELECT DISTINCT 0, provider, 0::BIGINT, 0::DOUBLE, 0::DOUBLE, 1::DOUBLE FROM priced
    UNION ALL
    SELECT iteration + 1, provider, count(*), sum(billed_amt), sum(price),
        sum(billed_amt) / sum(price)
    FROM (
        SELECT iteration, provider, billed_amt,
            sum(billed_amt) OVER alike / sum(cost_index) OVER alike AS price
        FROM priced
        JOIN fitted USING (provider)
        WHERE iteration < 10
        WINDOW alike AS (PARTITION BY diagnosis)
    )
    GROUP BY iteration, provider
)
SELECT * EXCLUDE (iteration) FROM fitted WHERE iteration = 10
