"""Data sources and sinks: datasets, stored tables, topics and files."""
