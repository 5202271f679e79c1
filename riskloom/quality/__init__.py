"""Table-level data quality: source tests, profiling, rejected rows and load audits."""
