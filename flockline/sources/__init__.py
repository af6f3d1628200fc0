"""Readers for delivered text files and the Parquet sinks.

Every reader takes a *line table*: one row per line of a delivered file, with columns
``file_name string, line_no bigint, value string, landed_at timestamp``. Line tables come
from :func:`flockline.sources.lines.load_line_table` (a Parquet copy of the delivery) or
:func:`flockline.sources.lines.load_text_files` (the raw files themselves).
"""
