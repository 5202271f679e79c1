-- uses: scored_members
SELECT gender, income_bracket,
    CASE
        WHEN age IS NULL THEN 'unknown' WHEN age < 40 THEN 'under_40' WHEN age < 65 THEN '40_to_64'
        ELSE '65_plus'
    END AS age_band,
    count(*) AS members, avg(risk_score) AS mean_score, median(risk_score) AS median_score,
    max(risk_score) AS max_score
FROM scored_members
GROUP BY CUBE (gender, income_bracket, age_band)
HAVING count(*) > 0
