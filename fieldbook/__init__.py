"""fieldbook: Spark-native cleaning and reporting for school vaccination records and trail listings.

The package is a set of plain functions:

* ``fieldbook.functions`` -- ``Column -> Column`` expressions (null sentinels, text-to-number
  guards, range labels, half-even rounding, snake_case names, CSV field splitting).
* ``fieldbook.operators`` -- generic ``DataFrame -> DataFrame`` operators (projection, filters,
  reshaping, joins, aggregates, windows, ordering, ordered categories, distributions, spatial
  containment, grid clustering).
* ``fieldbook.sources`` -- declared table schemas, Parquet/CSV scans and snapshot sinks, and the
  parser for submitted CSV report files.
* ``fieldbook.plans`` -- the analyses composed from those operators, each a function of
  ``(spark, folder)`` that returns a lazy DataFrame.
* ``fieldbook.streaming`` -- incremental ingestion of report lines with Structured Streaming.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
