-- uses: claims
WITH quartiles AS (
    SELECT diagnosis, list(billed_amt ORDER BY billed_amt)[(count(*) + 3) // 4] AS q1,
        list(billed_amt ORDER BY billed_amt)[(3 * count(*) + 3) // 4] AS q3
    FROM claims
    WHERE billed_amt IS NOT NULL
    GROUP BY diagnosis
    HAVING count(*) >= 20
)
SELECT visit_id, member_id, provider, diagnosis, billed_amt, q1, q3,
    round(q3 + 3 * (q3 - q1), 2) AS fence
FROM claims
JOIN quartiles USING (diagnosis)
WHERE billed_amt > fence
