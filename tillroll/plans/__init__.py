"""Whole jobs. Each ``*(spark, tables_dir, ...)`` function reads the tables in ``tables_dir``."""
