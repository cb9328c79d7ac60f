"""Named queries for air quality, and their SQL equivalents."""
