"""Data sources and sinks: source folders, CSV, databases and the data lake."""
