"""Runnable jobs of the month-end close and of the migration.

Each job exists twice: a builder over a ``Tables`` mapping and a report
period, and a runnable ``(spark, source_dir, ...)`` entry that reads the
tables from a folder.  Parameters default to the May 2021 run.
"""
