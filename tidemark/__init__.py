"""tidemark: many-series daily forecasting, year-over-year reporting, dataset triage and
simple recommenders, written as Spark DataFrame jobs.

Every operator takes DataFrames and key column names and works on any number of series at
once. Subpackages:

* ``functions`` - column expressions (text parsing, number formatting).
* ``sources``   - readers of the landed tables and sinks that write results.
* ``operators`` - DataFrame -> DataFrame building blocks (grids, features, splits, models,
  evaluation, year-over-year tables, recommenders, exploratory statistics).
* ``plans``     - jobs bound to the landed tables, taking ``(spark, tables_dir)``.
* ``streaming`` - Structured Streaming jobs that keep tables current as files land.
"""

__version__ = "0.1.0"
