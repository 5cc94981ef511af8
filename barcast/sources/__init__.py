"""Input tables, tables persisted by jobs, and scratch space on shared storage."""
