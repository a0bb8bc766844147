"""Batch and streaming analytics for ride fares, built on PySpark."""

__version__ = "0.2.0"
