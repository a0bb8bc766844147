"""Structured Streaming jobs.

Each job has a ``start_*`` function that takes a stream and an output directory, and a function taking
``(spark, data_dir)`` that replays a directory of ride tables through the job and returns its output.
"""
