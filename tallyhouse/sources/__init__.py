"""Storage I/O for warehouse tables, extract files, databases and scratch space."""
