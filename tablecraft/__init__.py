"""tablecraft: warehouse-modelling and product-analytics jobs on Spark.

Layout:

* ``sources``   -- declared schemas, table readers and table writers (sinks).
* ``functions`` -- column expressions shared by jobs (URL paths, JSON payloads, tiers, bitmaps).
* ``operators`` -- reusable ``DataFrame -> DataFrame`` building blocks (dedup, cumulation,
  type-2 history, sessions, skew-safe joins, quality checks, graphs).
* ``plans``     -- the batch jobs, each a function ``(spark, tables_dir) -> DataFrame``.
* ``streaming`` -- Structured Streaming jobs over a landing folder of click-event files.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
