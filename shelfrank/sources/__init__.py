"""Readers and writers for tables, models and indexes on any file system that Spark supports."""
