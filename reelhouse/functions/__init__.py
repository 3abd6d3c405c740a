"""Column expressions and SQL functions used across the jobs."""
