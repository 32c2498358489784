"""Column expressions shared by the operators, composed from Spark's built-in functions."""
