"""Vehicle GPS telemetry on Spark.

Landed feed responses and topic messages become a replayable raw history
(bronze), a cleaned and deduplicated ping table (silver), hourly fleet
statistics and grid heatmaps (gold), dashboard reports, and a tuned
random-forest model of traffic density.

Layout:

* ``functions``  column expressions: payload parsing, UTC time buckets, grid cells
* ``sources``    readers and writers: feed responses, topic, tables, catalog
* ``operators``  DataFrame -> DataFrame steps: bronze, cleansing, aggregates,
  reports, model
* ``streaming``  incremental stages with checkpoints and available-now triggers
* ``plans``      runnable jobs taking ``(spark, tables_dir)`` that chain the above
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
