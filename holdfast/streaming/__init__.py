"""Structured Streaming jobs that restart without losing or duplicating rows.

A watermark bounds state by dropping late rows, which is only acceptable for the append-only alerts
in ``alerts``. The other jobs process every row, however late. State is stored in partitioned
tables. Each micro-batch reads and rewrites only the affected partitions and commits them
atomically with its batch ID.
"""
