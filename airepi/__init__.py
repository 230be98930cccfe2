"""Air travel and epidemic analytics on Spark.

The package turns raw flight tracks, an airport list, a country code list,
daily case reports, vaccination feeds and social posts into a star schema
(date, country, airport and airline dimensions; airport-arrival, airline-route
and country-health facts) and answers trend and correlation questions over it.

Layout:

* ``schemas``    declared schemas, widths and required columns
* ``functions``  column expressions (day keys, airline codes, calendar parts)
* ``sources``    readers and writers for CSV, JSON, Parquet, manifests
* ``operators``  generic relational steps, quality gates, statistics
* ``plans``      staging, dimensions, facts, analyses and the monthly load
* ``streaming``  incremental versions of the staging and fact jobs
* ``jobs``       one callable per named job, taking ``(spark, data_dir)``
"""

__all__ = ["schemas", "functions", "sources", "operators", "plans", "streaming", "jobs"]
