"""Warehouse jobs: raw messages to facts, dimensions and summaries."""
