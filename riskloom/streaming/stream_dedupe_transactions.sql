SELECT DISTINCT * EXCLUDE (load_time) FROM txn_loads WHERE txn_id IS NOT NULL
UNION ALL
SELECT * EXCLUDE (load_time) FROM txn_loads WHERE txn_id IS NULL
