"""Column expressions. Each takes column names and compiles to Spark's built-in functions."""
