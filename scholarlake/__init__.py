"""Spark-native processing of scholarly Atom feeds.

Fetched feed pages and staged XML files are parsed into records, the records are
normalized into six Parquet tables (paper, contributor, paper_contributor,
category, paper_category, paper_submission), and harvest runs, stage metrics and
the tables themselves are summarized by DataFrame and Structured Streaming jobs.

Operators are plain functions from DataFrames to DataFrames (``operators``,
``sources``, ``streaming``); ``plans`` holds ready-made jobs that read the input
tables from a folder and return their result.
"""

__version__ = "0.1.0"
