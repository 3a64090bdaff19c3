"""Readers and writers: landed CSV and JSON feeds, the data lake, JDBC and generators."""
