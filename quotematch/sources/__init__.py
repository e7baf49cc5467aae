"""Data sources and sinks: tables, file directories, file formats and the store."""
