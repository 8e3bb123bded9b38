"""Jobs that write and maintain tables. Each is safe to interrupt at any point and rerun.

They write under ``output``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
