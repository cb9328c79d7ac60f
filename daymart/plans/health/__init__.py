"""Named queries for source health, and their SQL equivalents."""
