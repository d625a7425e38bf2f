"""freightlake: shipment, customer, port and tracking-event analytics on Apache Spark.

The package is layered:

* ``sources``   -- reading the raw tables, writing lake tables, CSV, stages, versioned tables.
* ``functions`` -- Column expressions: derived measures, rate card, serving conversions.
* ``operators`` -- generic DataFrame operators: latest row per key, reference checks,
  upsert, quality counts, percentiles, graph hops.
* ``plans``     -- the shipment domain: silver cleaning, enrichment, gold KPIs, reports.
* ``streaming`` -- Structured Streaming jobs over the event stream and the change feed.
* ``jobs``      -- runnable entry points ``job(spark, source_dir)`` that read the raw
  tables, run a plan, write its tables and return the result DataFrame.
"""

__version__ = "0.2.1"
