"""Landed CSV files held as lines (``file_path, line_no, line``): listing, generic reading into
header names and untyped cells, and two-level price headers.

One file may hold a large share of all lines, so lines are dealt out by file and block of lines.
What a file has as a whole (header, readability, row numbers) comes from one small row per block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.csvtext import cell_count, csv_cells, strip_cr, well_formed
from tidemark.functions.parsing import trim_ws
from tidemark.session import shuffle_partitions

CSV_SUFFIX = ".csv"
#: Line numbers of a file that are read together.
BLOCK_LINES = 65536


def csv_lines_only(lines: DataFrame) -> DataFrame:
    """Lines of files whose path ends in '.csv' exactly (not '.CSV', '.txt' or '.csv.bak')."""
    return lines.where(F.col("file_path").endswith(CSV_SUFFIX))


def dataset_name(path: F.Column) -> F.Column:
    """The last path segment without '.csv'."""
    return F.regexp_extract(path, r"([^/]*)\.csv$", 1)


def list_datasets(lines: DataFrame) -> DataFrame:
    """One row per CSV file: its dataset name and number of distinct lines."""
    files = csv_lines_only(lines).groupBy("file_path").agg(F.count_distinct("line_no").alias("n_lines"))
    return files.select("file_path", dataset_name(F.col("file_path")).alias("dataset"), "n_lines")


def clean_lines(lines: DataFrame) -> DataFrame:
    """CSV lines counted once per (file, line number), trailing '\\r' removed."""
    return (
        csv_lines_only(lines)
        .dropDuplicates(["file_path", "line_no"])
        .select("file_path", "line_no", strip_cr(F.col("line")).alias("text"))
    )


def laid_out(lines: DataFrame) -> DataFrame:
    """CSV lines counted once, in the one layout that reading and profiling share.

    Columns: file_path, block (of ``BLOCK_LINES`` line numbers), text without its trailing '\\r', filled
    (not blank) and nth, the number of filled lines of the block up to this one. All lines of a
    block are in one partition, so later steps by file and block don't move them again. Lines are small but
    slow to parse, so they are spread over a fixed number of tasks.
    """
    block = F.floor(F.col("line_no") / BLOCK_LINES).alias("block")
    spread = csv_lines_only(lines).select("file_path", block, "line_no", "line").repartition(shuffle_partitions(lines.sparkSession), "file_path", "block")
    once = spread.dropDuplicates(["file_path", "block", "line_no"]).withColumn("text", strip_cr(F.col("line")))
    filled = trim_ws(F.col("text")) != ""
    nth = F.count_if(filled).over(Window.partitionBy("file_path", "block").orderBy("line_no"))
    return once.select("file_path", "block", "text", filled.alias("filled"), nth.alias("nth"))


def csv_rows(lines: DataFrame, per_file: DataFrame | None = None, first: int | None = None) -> DataFrame:
    """Data rows of readable files, numbered 1.. in line order: file_path, row_no, cells, header.

    A file's first line that is not blank is its header. A file is unreadable if a line has an
    unclosed quote or more cells than the header. ``per_file`` adds its columns to the rows of the
    files it has, and leaves the others out. With ``first``, only so many rows of each file are split
    into cells; counts per block tell where they are.
    """
    laid = laid_out(lines).where("filled")
    blocks = laid.groupBy("file_path", "block").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(well_formed(F.col("text"))).alias("well_formed"),
        F.max(cell_count(F.col("text"))).alias("widest"),
        F.max(F.when(F.col("nth") == 1, F.col("text"))).alias("opening"),
    )
    along = Window.partitionBy("file_path").orderBy("block")
    whole = along.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    numbered = blocks.select(
        "file_path", "block",
        csv_cells(F.first("opening").over(whole)).alias("header"),
        (F.sum("n").over(along) - F.col("n") - 1).alias("before"),  # the header is no data row
        F.min("well_formed").over(whole).alias("well_formed"),
        F.max("widest").over(whole).alias("widest"),
    )
    readable = numbered.where(F.col("well_formed") & (F.col("widest") <= F.size("header"))).drop("well_formed", "widest")
    if first is not None:
        readable = readable.where(F.col("before") < first)
    added = [c for c in per_file.columns if c != "file_path"] if per_file is not None else []
    if per_file is not None:
        readable = readable.join(per_file, "file_path")
    rows = laid.join(readable, ["file_path", "block"]).withColumn("row_no", F.col("before") + F.col("nth"))
    rows = rows.where(F.col("row_no").between(1, first) if first is not None else F.col("row_no") >= 1)
    return rows.select("file_path", "row_no", csv_cells(F.col("text")).alias("cells"), "header", *added)


def raw_cells(rows: DataFrame) -> DataFrame:
    """Long form: one row per data row and header position, cell null when the line is shorter."""
    return rows.select(
        "file_path", "row_no", "cells", F.posexplode("header").alias("__pos", "column")
    ).select(
        "file_path",
        F.col("row_no").cast("long").alias("row_no"),
        (F.col("__pos") + 1).cast("int").alias("col_no"),
        "column",
        F.get("cells", F.col("__pos")).alias("cell"),
    )


def flatten_headers(lines: DataFrame) -> DataFrame:
    """Header names per file, flattening two-level price headers ('Close' over 'ABCDE' -> 'Close_ABCDE').

    A file has a two-level header when its first three lines begin with 'Price', 'Ticker' and
    'Date'; names then join the non-empty cells of lines 1 and 2 by '_', position 1 being
    'Date'. Other files keep their first line's cells.
    """
    top = clean_lines(lines).where(F.col("line_no") <= 3).select(
        "file_path", "line_no", "text", csv_cells(F.col("text")).alias("cells")
    )
    per_file = top.groupBy("file_path").agg(
        F.first(F.when(F.col("line_no") == 1, F.col("cells")), ignorenulls=True).alias("l1"),
        F.first(F.when(F.col("line_no") == 1, F.col("text")), ignorenulls=True).alias("t1"),
        F.first(F.when(F.col("line_no") == 2, F.col("cells")), ignorenulls=True).alias("l2"),
        F.first(F.when(F.col("line_no") == 3, F.col("cells")), ignorenulls=True).alias("l3"),
    ).where(F.col("t1").isNotNull() & (trim_ws(F.col("t1")) != ""))
    two = (
        (F.get("l1", 0) == "Price") & (F.get("l2", 0) == "Ticker") & (F.get("l3", 0) == "Date")
    )
    per_file = per_file.withColumn("two_level", F.coalesce(two, F.lit(False)))
    exploded = per_file.select("file_path", "two_level", "l2", F.posexplode("l1").alias("__pos", "__c1"))
    c2 = F.get("l2", F.col("__pos"))
    joined = F.concat_ws("_", F.when(F.col("__c1") != "", F.col("__c1")), F.when(c2 != "", c2))
    name = F.when(~F.col("two_level"), F.col("__c1")).when(F.col("__pos") == 0, F.lit("Date")).otherwise(joined)
    return exploded.select(
        "file_path", (F.col("__pos") + 1).cast("int").alias("col_no"), name.alias("name"), "two_level"
    )
