"""Column expression helpers that take column names. All use Spark functions and ignore the session time zone."""
