"""Data sources and sinks: the archive, the staging area, stored tables and databases."""
