"""Structured Streaming jobs over the daily feeds.

Rows can arrive weeks late or more than once, and late data must never be dropped, so there are no
watermarks. State is bounded in other ways. Jobs that cover one reporting period keep one entry per
loan in Spark's state store. Jobs that cover the full history keep their state in a date-partitioned
table and read only the dates affected by each batch.

Each job processes the available files and returns its result table. Rerun it with the same
``output`` to resume from the checkpoint, or pass a trigger interval as ``every`` to keep it running.
"""
