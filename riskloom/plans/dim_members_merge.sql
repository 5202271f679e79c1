-- uses: members
SELECT * RENAME (load_time AS source_load_time), year(join_date)::INT AS join_year FROM members
