"""Data sources and sinks: topics, directories, databases and CSV files."""
