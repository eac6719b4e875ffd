"""Structured Streaming jobs that process directories of incoming Parquet files.

Each job stores its checkpoint and tables under one output directory. When restarted on the same
directory, it resumes without losing or duplicating rows. Late data is never dropped.
"""
