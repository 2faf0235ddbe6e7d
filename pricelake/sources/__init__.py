"""Readers and writers: table folders, raw landing logs, sinks and the catalog."""
