"""Column expressions for dates, text and deterministic randomness, using only built-in Spark functions."""
