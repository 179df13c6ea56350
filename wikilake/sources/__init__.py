"""Data sources and sinks: tables, the archive, releases, SQLite files and the wiki."""
