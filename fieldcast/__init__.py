"""fieldcast: agricultural weather pipelines on Spark.

Hourly weather history and five-day forecasts for any number of farm
locations are landed as raw tables, cleaned into a staging layer and
turned into a star schema (location and date dimensions, hourly spraying
advice, daily chill units).  Every step is a DataFrame transformation so
Catalyst plans it and the work spreads over the cluster.

Layout:

* ``sources``   -- declared schemas, table readers, request planning,
                   response fetching, JDBC round trips.
* ``functions`` -- column expressions: spraying and chill rules, calendar
                   parts, JSON screening of responses, revision order.
* ``operators`` -- DataFrame -> DataFrame building blocks (staging,
                   warehouse, analytics, quality reports, dense ids).
* ``plans``     -- whole jobs: refreshes, loads, incremental upkeep and
                   the ``(spark, tables_dir)`` entry points.
* ``streaming`` -- Structured Streaming ingest and monitors.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
