"""weekwise: weekly retail sales analytics as Spark DataFrame jobs.

The library reads weekly sales tables, checks and cleans them, enriches them
with dimension tables, computes per-series statistics and centred moving
averages, derives weekly seasonality indices, trains and compares demand
regressors, and keeps restated sales current from a delivery stream.

Layout:

* ``weekwise.functions`` - column expressions (periods, capping, rounding,
  series keys, flag codes).
* ``weekwise.operators`` - DataFrame to DataFrame operators (filters,
  projections, joins, aggregates, series windows, data quality).
* ``weekwise.sources`` - table, CSV, text and JDBC sources and sinks.
* ``weekwise.plans`` - named jobs that read a folder of tables and return a
  result DataFrame.
* ``weekwise.streaming`` - Structured Streaming jobs over the delivery feed.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
