"""Batch jobs.

Each job consists of a DataFrame transformation and a ``(spark, data_dir)`` entry point that runs it
on a directory of ride tables.
"""
