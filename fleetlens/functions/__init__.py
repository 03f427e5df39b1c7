"""Column expressions shared by the queries (all built-in Spark functions)."""
