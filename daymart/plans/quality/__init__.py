"""Named queries and SQL statements for data quality."""
