"""Column expressions for dates and numbers, using Spark's built-in functions."""
