"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface, and the query that applies it to
a folder of Parquet tables. All of them treat a null text as empty unless they say otherwise.
"""
