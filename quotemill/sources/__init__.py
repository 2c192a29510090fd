"""Data sources and sinks: landing files, topics, keyed tables and external databases."""
