"""Data sources and sinks: source dumps, stored tables and relational databases."""
