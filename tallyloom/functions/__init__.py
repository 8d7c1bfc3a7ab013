"""Column expressions for amounts, dates and text, using only built-in Spark functions."""
