"""Runnable jobs. Each takes ``(spark, source_dir)``: the folder holding the raw tables.

A job reads the raw tables, runs its plan, writes the tables it owns into the lake that
belongs to ``source_dir`` (see :class:`freightlake.sources.lake.Lake`) and returns its
result as a DataFrame; the caller decides when to run it.
"""
