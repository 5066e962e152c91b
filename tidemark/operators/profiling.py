"""Type evidence and detection for untyped CSV datasets: column profiles, date and value
column choice, measure selection and classification into dataset kinds.

Profiles are one partial aggregation per file and column. Every per-file decision then works on
that file's profile array (one entry per column, so small) with higher-order functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.csvtext import csv_cells, well_formed
from tidemark.functions.parsing import parse_time_text, strict_number, trim_ws
from tidemark.sources.csv_folder import dataset_name, laid_out

# Column names that mark a date column when choosing one for modelling.
DATE_NAMES_DETECT = ["date", "day", "timestamp", "ds"]
# Column names that mark the time column when classifying a dataset.
DATE_NAMES_CLASSIFY = ["date", "ds", "timestamp", "time"]
# First header cells that mark a dated file whose first column is the date.
DATE_NAMES_SERIES_FILE = ["date", "ds", "day", "timestamp", "time"]
# Close-price column names, in order of preference, compared exactly.
TARGET_NAMES = ["Close", "close", "Adj Close", "Adj_Close", "adjclose"]
# Text columns of an item table, in order of preference.
ITEM_TEXT_NAMES = ["text", "description", "title"]
MIN_SERIES_DATES = 8


def file_profiles(lines: DataFrame) -> DataFrame:
    """One row per CSV file: file_path, readable, n (data rows), n_cols and prof, its columns in order.

    An entry of ``prof`` has col_no, column (the header's name) and the numbers of data cells that are
    not blank, parse as dates and parse as strict numbers. The lines are read and moved once: every
    block of lines counts all its cells and remembers its first line, and the first line of a file's
    first block, which is the header, is taken off again.
    """
    opens = F.col("filled") & (F.col("nth") == 1)
    laid = laid_out(lines).select("file_path", "block", "filled", opens.alias("opens"), well_formed(F.col("text")).alias("well_formed"), csv_cells(F.col("text")).alias("cells"))
    cells = laid.select("file_path", "block", "filled", "opens", "well_formed", F.posexplode("cells").alias("pos", "cell"))
    marks = {"n_nonnull": F.col("cell") != "", "n_dates": parse_time_text(F.col("cell")).isNotNull(), "n_numbers": strict_number(F.col("cell")).isNotNull()}
    cells = cells.select("*", *[mark.cast("long").alias(name) for name, mark in marks.items()])
    columns = cells.groupBy("file_path", "pos").agg(
        F.count_if("filled").alias("n"),
        F.min("well_formed").alias("well_formed"),
        F.min(F.when(F.col("opens"), F.struct("block", "cell", *marks))).alias("opening"),
        *[F.sum(name).alias(name) for name in marks],
    )
    counts = [(F.col(name) - F.col("opening")[name]).alias(name) for name in marks]
    entry = F.struct((F.col("pos") + 1).cast("int").alias("col_no"), F.col("opening.cell").alias("column"), *counts, F.col("opening.block").alias("block"))
    files = columns.groupBy("file_path").agg(
        (F.max("n") - 1).alias("n"),
        F.count(F.lit(1)).alias("n_cols"),
        F.min("well_formed").alias("well_formed"),
        F.min("opening.block").alias("first"),
        F.sort_array(F.collect_list(entry)).alias("prof"),
    )
    # a cell beyond the header has no opening cell in the file's first block
    headed = F.forall("prof", lambda e: e["block"].eqNullSafe(F.col("first")))
    readable = F.col("well_formed") & F.col("first").isNotNull() & headed
    return files.select("file_path", readable.alias("readable"), "n", "n_cols", F.transform("prof", lambda e: e.dropFields("block")).alias("prof"))


def column_profiles(profiles: DataFrame) -> DataFrame:
    """Per readable file and header position: data rows, non-blank, date and number cells."""
    entries = profiles.where("readable").select("file_path", F.col("n").alias("n_cells"), F.explode("prof").alias("e"))
    return entries.select("file_path", "e.col_no", "e.column", "n_cells", "e.n_nonnull", "e.n_dates", "e.n_numbers")


def _first_pos(prof: Column, pred) -> Column:
    """Smallest col_no of entries satisfying ``pred`` (null if none)."""
    return F.array_min(F.transform(F.filter(prof, pred), lambda p: p["col_no"]))


def _last_pos(prof: Column, pred) -> Column:
    return F.array_max(F.transform(F.filter(prof, pred), lambda p: p["col_no"]))


def _name_at(prof: Column, pos: Column) -> Column:
    return F.get(F.transform(F.filter(prof, lambda p: p["col_no"] == pos), lambda p: p["column"]), 0)


def _lower_name(p: Column) -> Column:
    return F.lower(trim_ws(p["column"]))


def _named_exactly(name: str):
    """Predicate on a profile entry; a one-argument lambda (Spark passes an index to two)."""
    return lambda p: p["column"] == name


def _named_lower(name: str):
    return lambda p: _lower_name(p) == name


def _date_choice() -> tuple[Column, Column]:
    """Position of a profiled file's date column, and the rule that found it."""
    prof, n = F.col("prof"), F.col("n")
    by_name = _first_pos(prof, lambda p: _lower_name(p).isin(*DATE_NAMES_DETECT))
    first_dates = F.get(prof, 0)["n_dates"]
    best = F.array_max(F.transform(prof, lambda p: F.struct(p["n_dates"].alias("d"), (-p["col_no"]).alias("neg"))))
    content_ok = best["d"] > F.greatest(F.lit(1.0), n * 0.1)
    rule = (
        F.when(by_name.isNotNull(), "name")
        .when(first_dates > n * 0.5, "first")
        .when(content_ok, "content")
        .otherwise("default")
    )
    pos = (
        F.when(by_name.isNotNull(), by_name)
        .when(first_dates > n * 0.5, F.lit(1))
        .when(content_ok, -best["neg"])
        .otherwise(F.lit(1))
    )
    return pos.cast("int"), rule


def _with_rows(profiles: DataFrame) -> DataFrame:
    return profiles.where("readable AND n >= 1")


def detect_date_columns(profiles: DataFrame) -> DataFrame:
    """The date column: by name, else column 1 if most cells are dates, else most dates, else 1."""
    pos, rule = _date_choice()
    out = _with_rows(profiles).select("file_path", "prof", pos.alias("date_col_no"), rule.alias("rule"))
    return out.select("file_path", "date_col_no", _name_at(F.col("prof"), F.col("date_col_no")).alias("date_column"), "rule")


def detect_date_value_pair(profiles: DataFrame) -> DataFrame:
    """The last column with enough dates and the last other column with enough numbers.

    Threshold t = max(1, floor(n / 4)) over the same n rows the counts use.
    """
    prof = F.col("prof")
    t = F.greatest(F.lit(1), F.floor(F.col("n") / 4))
    date = F.coalesce(_last_pos(prof, lambda p: p["n_dates"] >= t), F.lit(1))
    with_date = _with_rows(profiles).select("file_path", "prof", "n_cols", t.alias("__t"), date.alias("date_col_no"))
    value = _last_pos(prof, lambda p: (p["n_numbers"] >= F.col("__t")) & (p["col_no"] != F.col("date_col_no")))
    fallback = F.when(F.col("n_cols") >= 2, F.lit(2)).otherwise(F.lit(1))
    return with_date.select(
        "file_path", F.col("date_col_no").cast("int"), F.coalesce(value, fallback).cast("int").alias("value_col_no")
    )


def select_target_column(profiles: DataFrame, names: DataFrame) -> DataFrame:
    """The measure column: the first close-price name present, else the first other numeric column.

    ``names``: flattened header names (file_path, col_no, name) used for two-level files.
    """
    named = names.groupBy("file_path").agg(F.map_from_entries(F.collect_list(F.struct("col_no", "name"))).alias("__names"))
    base = _with_rows(profiles).withColumn("date_col_no", _date_choice()[0]).join(named, "file_path", "left")
    prof = F.transform(
        F.col("prof"),
        lambda p: p.withField("column", F.coalesce(F.element_at(F.col("__names"), p["col_no"]), p["column"])),
    )
    base = base.withColumn("prof", prof)
    by_name = F.lit(None).cast("int")
    for cand in reversed(TARGET_NAMES):
        pos = _first_pos(F.col("prof"), _named_exactly(cand))
        by_name = F.when(pos.isNotNull(), pos).otherwise(by_name)
    numeric = _first_pos(F.col("prof"), lambda p: (p["n_numbers"] > 0) & (p["col_no"] != F.col("date_col_no")))
    pos = F.coalesce(by_name, numeric).cast("int")
    rule = F.when(by_name.isNotNull(), "name").when(numeric.isNotNull(), "numeric").otherwise("none")
    out = base.select("file_path", "prof", pos.alias("target_col_no"), rule.alias("rule"))
    return out.select("file_path", "target_col_no", _name_at(F.col("prof"), F.col("target_col_no")).alias("target"), "rule")


def classify_datasets(profiles: DataFrame) -> DataFrame:
    """Kind of every CSV file: unreadable, time_series, ratings, items or table, with the chosen columns.

    A series' columns are also given by position, since a header may repeat a name.
    """
    prof = F.col("prof")
    date_pos = _first_pos(prof, lambda p: _lower_name(p).isin(*DATE_NAMES_CLASSIFY))
    date_dates = F.get(F.transform(F.filter(prof, lambda p: p["col_no"] == date_pos), lambda p: p["n_dates"]), 0)
    value_pos = _first_pos(prof, lambda p: (p["n_numbers"] > 0) & (p["col_no"] != date_pos))

    def has(name: str) -> Column:
        return F.exists(prof, lambda p: _lower_name(p) == name)

    text_pos = F.coalesce(*[_first_pos(prof, _named_lower(n)) for n in ITEM_TEXT_NAMES])
    is_series = date_pos.isNotNull() & (date_dates >= MIN_SERIES_DATES) & value_pos.isNotNull()
    is_ratings = has("user_id") & has("item_id") & has("rating")
    is_items = has("item_id") & text_pos.isNotNull()
    kind = F.when(is_series, "time_series").when(is_ratings, "ratings").when(is_items, "items").otherwise("table")
    readable = F.col("readable")
    return profiles.select(
        "file_path",
        dataset_name(F.col("file_path")).alias("dataset"),
        F.when(readable, kind).otherwise("unreadable").alias("kind"),
        F.when(readable & is_series, _name_at(prof, date_pos)).alias("date_column"),
        F.when(readable & is_series, _name_at(prof, value_pos)).alias("value_column"),
        F.when(readable & ~is_series & ~is_ratings & is_items, _name_at(prof, text_pos)).alias("text_column"),
        F.when(readable & is_series, date_pos).alias("date_col_no"),
        F.when(readable & is_series, value_pos).alias("value_col_no"),
    )


def dataset_kind_counts(classified: DataFrame) -> DataFrame:
    """Number of files of each kind."""
    return classified.groupBy("kind").agg(F.count(F.lit(1)).alias("n"))


def dataset_overview(classified: DataFrame, rows: DataFrame) -> DataFrame:
    """Size per dataset: grid days for series, distinct item ids for ratings, rows otherwise.

    ``rows`` carry their file's ``kind`` and ``date_col_no``.
    """
    day = F.when(F.col("kind") == "time_series", F.to_date(parse_time_text(F.get("cells", F.col("date_col_no") - 1))))
    item_at = F.array_position(F.transform("header", lambda c: F.lower(c)), "item_id")
    item = F.when((F.col("kind") == "ratings") & (item_at > 0), F.get("cells", (item_at - 1).cast("int")))
    per_file = rows.select("file_path", day.alias("day"), item.alias("item")).groupBy("file_path").agg(
        F.count(F.lit(1)).alias("__rows"), F.min("day").alias("__lo"), F.max("day").alias("__hi"), F.count_distinct("item").alias("__items")
    )
    count = (
        F.when(F.col("kind") == "time_series", F.datediff("__hi", "__lo") + 1)
        .when(F.col("kind") == "ratings", F.coalesce("__items", F.lit(0)))
        .when(F.col("kind").isin("items", "table"), F.coalesce("__rows", F.lit(0)))
    )
    return classified.join(per_file, "file_path", "left").select(
        "file_path", "dataset", "kind", count.cast("long").alias("count")
    )


def dated_file_rows(rows: DataFrame) -> DataFrame:
    """Rows of files whose first header cell names a date: time from cell 1, value from cell 2."""
    first = F.lower(trim_ws(F.get("header", 0)))
    dated = rows.where(first.isin(*DATE_NAMES_SERIES_FILE))
    return dated.select(
        "file_path", F.col("row_no").cast("long"),
        parse_time_text(F.get("cells", 0)).alias("ts"),
        strict_number(F.get("cells", 1)).alias("value"),
    ).where(F.col("ts").isNotNull())
