-- uses: parsed_members
-- The cleaned members of each delivery.
SELECT *, year(join_date)::INT AS join_year
FROM parsed_members
QUALIFY row_number() OVER (
    PARTITION BY delivery, member_id
    ORDER BY name, age, gender, city, join_date, member_status, income_bracket
) = 1
