"""Structured Streaming jobs over the tracking-event stream and the shipment change feed.

Streams are read from a folder of Parquet files with the declared schema (``readStream``
never infers). Stateful results are kept either in Spark's state store (streaming
aggregations in update mode) or in the sink itself; every sink write goes through
``foreachBatch`` into a versioned or epoch-partitioned lake table, so a micro-batch that
is replayed after a failure rewrites the same output instead of adding to it.
"""
