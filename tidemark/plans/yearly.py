"""Jobs over uploaded yearly CSV text and the manual edits made to the resulting tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.formatting import csv_figures
from tidemark.operators import year_edits as YE
from tidemark.operators import yoy as Y
from tidemark.sources.tables import read_table
from tidemark.sources.yearly_text import parse_yearly_lines

KEYS = ["upload_id"]


def parse_yearly_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed (year, value, count) per kept line of every upload."""
    return parse_yearly_lines(read_table(spark, tables_dir, "yearly_uploads"))


def latest_line_per_year(parsed: DataFrame) -> DataFrame:
    """Per upload and year the line with the greatest line number (a repeated year corrects)."""
    return parsed.groupBy(*KEYS, "year").agg(
        F.max_by(F.struct("value", "count"), "line_no").alias("__l")
    ).select(*KEYS, "year", "__l.value", "__l.count")


def yearly_preaggregated(spark: SparkSession, tables_dir: str, from_year: int = 2019, to_year: int = 2024) -> DataFrame:
    """Uploaded value and count as yearly avg, sum and last on a year spine (count 0 reads 1)."""
    parsed = parse_yearly_uploads(spark, tables_dir)
    latest = latest_line_per_year(parsed)
    avg, cnt = Y.preaggregated_values(F.col("value"), F.col("count"))
    rows = latest.select(*KEYS, "year", cnt.alias("count"), avg.alias("avg"), F.col("value").alias("sum"), F.col("value").alias("last"))
    spine = Y.year_spine(parsed, KEYS, from_year, to_year)
    return spine.join(rows, [*KEYS, "year"], "left").select(
        *KEYS, F.col("year").cast("int"), F.coalesce("count", F.lit(0)).cast("long").alias("count"), "avg", "sum", "last"
    )


def standalone_table(parsed: DataFrame) -> DataFrame:
    """Per upload and listed year: average from value and count, and change versus the previous listed year."""
    latest = latest_line_per_year(parsed)
    avg, cnt = Y.preaggregated_values(F.col("value"), F.col("count"))
    table = latest.select(*KEYS, "year", avg.alias("value"), cnt.cast("long").alias("count"))
    return Y.yoy_change(table, KEYS)


def yoy_standalone_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly table per upload with changes; written as CSV and as JSON."""
    from tidemark.session import new_run_dir
    from tidemark.sources.sinks import write_csv, write_json, write_parquet

    run = new_run_dir(spark, "yoy_standalone_report")
    table = standalone_table(parse_yearly_uploads(spark, tables_dir))
    report = spark.read.parquet(write_parquet(table, run + "/report"))
    ordered = report.repartition(*KEYS).sortWithinPartitions(*KEYS, "year")
    write_csv(ordered, run + "/csv")
    write_json(ordered, run + "/json")
    return report


def export_lines(report: DataFrame) -> DataFrame:
    """CSV lines of each upload's yearly table: a header as line 1, then one line per year."""
    cells = report.withColumn("cells", csv_figures(F.col("value"), F.col("diff"), F.col("pct")))
    diff = F.when(F.col("cells.diff").contains(","), F.concat(F.lit('"'), "cells.diff", F.lit('"'))).otherwise(F.col("cells.diff"))
    line = F.concat_ws(",", "year", "cells.value", "count", diff, "cells.pct")
    number = F.row_number().over(Window.partitionBy(*KEYS).orderBy("year")) + 1
    rows = cells.select(*KEYS, number.cast("int").alias("line_no"), line.alias("line"))
    header = report.select(*KEYS).distinct().select(*KEYS, F.lit(1).alias("line_no"), F.lit("Year,Value,Count,Diff,Pct").alias("line"))
    return header.unionByName(rows)


def yoy_export_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yearly table of each upload as CSV text, also written as text files with an upload's lines in order."""
    from tidemark.session import new_run_dir, ship_package
    from tidemark.sources.sinks import write_parquet

    ship_package(spark)
    run = new_run_dir(spark, "yoy_export_text")
    lines = spark.read.parquet(write_parquet(export_lines(standalone_table(parse_yearly_uploads(spark, tables_dir))), run + "/lines"))
    lines.repartition(*KEYS).sortWithinPartitions(*KEYS, "line_no").select("line").write.text(run + "/text")
    return lines


def upsert_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Imported rows then valid manual inserts per upload; the last write for a year wins."""
    parsed = parse_yearly_uploads(spark, tables_dir)
    return YE.last_writes(parsed, read_table(spark, tables_dir, "year_edits"))


def folded_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every upload's yearly table after its edits, with manual marks and figures."""
    initial = standalone_table(parse_yearly_uploads(spark, tables_dir)).select(*KEYS, "year", "value", "count")
    return YE.apply_edits(initial, read_table(spark, tables_dir, "year_edits"))


def apply_year_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every upload's yearly table after its valid edits, applied in time order."""
    return folded_tables(spark, tables_dir).select(*KEYS, "year", "value", "count", "last_edit_id")


def yoy_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edited tables with changes recomputed against the previous remaining year; manual overrides kept."""
    from tidemark.session import new_run_dir
    from tidemark.sources.sinks import write_parquet

    corrected = YE.recompute_changes(folded_tables(spark, tables_dir))
    path = write_parquet(corrected, new_run_dir(spark, "yoy_corrections"))
    return spark.read.parquet(path)
