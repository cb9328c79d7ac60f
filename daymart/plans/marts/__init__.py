"""Named queries and SQL statements for the daily mart."""
