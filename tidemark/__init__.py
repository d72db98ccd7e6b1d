"""tidemark: a PySpark library for an online shop's real-time warehouse.

Raw app behaviour logs, database change feeds and sensor readings are turned
into cleaned facts, dimensions and windowed summaries with DataFrame
operators that run the same way on tables and on Structured Streaming.
"""

__version__ = "0.1.0"
