"""Batch, incremental and streaming table loads on PySpark."""

__version__ = "0.1.0"
