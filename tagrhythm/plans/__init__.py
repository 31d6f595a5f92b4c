"""Plans compose operators into jobs and decide which intermediate results are materialized."""
