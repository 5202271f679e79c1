-- uses: risk_facts
SELECT * EXCLUDE (build) FROM risk_facts WHERE build = 'first day'
