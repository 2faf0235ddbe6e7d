"""pricelake: retail food price analytics on Apache Spark.

The library turns landed JSON price documents into cleaned ("silver") Parquet
tables and builds reporting marts and dashboard figures on top of them.  Every
step is a DataFrame transform planned by Catalyst; paths, run days and clocks
are arguments.

Sub-packages:

* ``functions``  -- Column expressions (price cleaning, calendars, labels, JSON).
* ``operators``  -- generic DataFrame operators (filters, ranking, joins, numbering).
* ``sources``    -- readers and writers: table folders, raw landing logs, sinks, catalog.
* ``plans``      -- the domain jobs: collection, raw checks, silver, gold, reports, checks.
* ``streaming``  -- Structured Streaming versions of the market survey jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
