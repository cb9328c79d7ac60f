"""Named queries for historical verdicts, and their SQL equivalents."""
