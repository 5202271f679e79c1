-- uses: members
SELECT *, spent / sum(spent) OVER (PARTITION BY member_id) AS share,
    sum(spent) OVER (PARTITION BY income_bracket, category)
        / sum(spent) OVER (PARTITION BY income_bracket) AS peer_share
FROM (
    SELECT member_id, category, income_bracket, fsum(amount) AS spent
    FROM txn_loads
    JOIN members USING (member_id)
    WHERE amount > 0
    GROUP BY ALL
)
