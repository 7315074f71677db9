"""Column expressions for amounts, dates, period labels and verdicts, using only Spark built-ins."""
