"""Readers and writers: stored tables, mapping files, landed lines, NDJSON sinks."""
