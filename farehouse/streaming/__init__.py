"""Structured Streaming jobs that incrementally update tables from landing folders.

No job sets a watermark: messages arrive days late and meter clocks can be years ahead, so any
watermark would drop valid trips. State that grows only with the date range is kept in Spark's
state store. State that grows with trip volume is kept in date-partitioned tables, and each batch
reads only the partitions it affects.
"""
