"""Named queries and SQL statements for streaming jobs."""
