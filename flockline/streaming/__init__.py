"""Structured Streaming jobs over delivered files as they land.

Sources are streams of line rows (``file_name, line_no, value, landed_at``), one
delivered file at a time. Sinks are exactly-once: Spark's file sink with a checkpoint, or
``foreachBatch`` writing each micro-batch to a folder named by its batch id (a replayed
batch overwrites its own folder, so a restart neither loses nor duplicates rows).
"""
