"""Column expressions evaluated inside Spark."""
