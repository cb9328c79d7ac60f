"""Named queries for calendars and transit, and their SQL equivalents."""
