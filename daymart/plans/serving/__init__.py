"""Named queries and SQL statements for verdicts and briefs."""
