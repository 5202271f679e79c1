SELECT * EXCLUDE (load_time), if(amount >= 5000, 1, 0) AS is_large_txn, load_time FROM txn_loads
