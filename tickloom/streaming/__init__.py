"""Structured Streaming jobs over directories of incoming Parquet files.

Each job starts a query and returns it. By default the query processes all available files and
stops; with ``every`` it keeps running at that trigger interval. When restarted with the same
``checkpoint``, it resumes without losing or duplicating data.
"""
