"""Readers and writers: table snapshots, message topics, files and sinks."""
