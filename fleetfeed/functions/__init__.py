"""Column expressions for raw feed text, using only built-in Spark functions."""
