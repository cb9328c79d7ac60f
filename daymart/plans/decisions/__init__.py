"""Named queries for additional recommendations, and their SQL equivalents."""
