"""Predefined queries over a data directory: functions that take ``(spark, data_dir)`` and return a DataFrame.

Queries that also write data take an ``output`` directory, which defaults to a scratch location.
"""
