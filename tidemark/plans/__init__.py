"""Jobs bound to the landed tables. Each takes ``(spark, tables_dir)`` and returns a DataFrame;
jobs with side effects (tables, models, exports) write them under a fresh run folder."""
