"""tablelab: everyday data-science operators on Spark DataFrames.

Every operator takes and returns a ``pyspark.sql.DataFrame`` and is built from
Spark SQL expressions, window functions, joins and aggregates, so that Catalyst
plans it and the work scales with the cluster.  Sub-packages:

* ``functions`` - column expressions (dates, seeded randomness, rounding).
* ``operators`` - table operators grouped by theme (events, profiling,
  summaries, windows, sampling, features, evaluation, forecasting, ...).
* ``sources``   - readers and writers (parquet tables, delimited folders,
  JDBC, label-routed writes).
* ``streaming`` - Structured Streaming jobs over the event log.
* ``plans``     - ready-made jobs that read named tables and compose the
  operators; each takes ``(spark, base_dir)`` and returns a DataFrame.
"""

__version__ = "0.1.0"
