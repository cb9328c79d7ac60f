"""Named queries and SQL statements for forecast ingestion."""
