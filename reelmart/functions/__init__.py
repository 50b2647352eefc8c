"""Column expressions composed of Spark built-ins, all independent of the session time zone."""
