"""Readers and writers: declared-schema scans, raw JSON line checks and committed sinks."""
