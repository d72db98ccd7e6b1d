"""Structured Streaming forms of the warehouse jobs.

Each stream reads message files (or a topic) from the earliest position,
runs the same DataFrame functions as the batch jobs per micro-batch, and
writes every output under ``batch=<id>`` folders: a replayed batch
overwrites its own folder, so restarts from the checkpoint neither lose nor
double rows.
"""
