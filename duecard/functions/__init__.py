"""Column expressions shared across jobs, composed from built-in Spark functions."""
