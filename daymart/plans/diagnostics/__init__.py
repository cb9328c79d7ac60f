"""Named queries for data issues that the quality gate misses, and their SQL equivalents."""
