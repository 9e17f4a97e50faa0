"""Data sources and sinks: files, stored tables, databases and web APIs."""
