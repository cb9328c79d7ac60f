"""Named queries and SQL statements for machine learning models."""
