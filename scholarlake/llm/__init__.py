"""Operators that prepare a text corpus for training language models.

Each module holds one operator: functions from DataFrames to DataFrames, and a
ready-made job of (spark, data_dir) that runs it over the whole input table.
"""
