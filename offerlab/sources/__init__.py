"""Readers and writers: declared-schema table scans, text formats, layers and logs."""
