"""Reports on the load history: risk, membership, spending, cost of care, and fraud."""
