"""I/O for input tables, warehouse tables, files and the forecast service."""
