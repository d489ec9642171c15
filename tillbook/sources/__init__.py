"""Data sources and sinks: extracts, the change feed, databases and stored tables."""
