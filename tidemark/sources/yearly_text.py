"""Parsing of uploaded yearly CSV text (``year,value[,count[,note]]``) into typed rows.

Lines are split on commas and trimmed; numbers are read leniently (leading digits). The first
non-blank line of an upload is a header, and skipped, when any of its cells has no leading
integer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.parsing import leading_int, prefix_number, trim_ws


def parse_yearly_lines(uploads: DataFrame) -> DataFrame:
    """One row per kept line: upload_id, line_no, year, value, count.

    year = leading integer of cell 1; value = longest leading number of cell 2 (null if none);
    count = 1 without a third cell, else its leading integer, or 0 if it has none. Lines with
    fewer than 2 cells or no year are dropped.
    """
    lines = (
        uploads.dropDuplicates(["upload_id", "line_no"])
        .select("upload_id", "line_no", F.regexp_replace("line", "\r$", "").alias("__text"))
        .where(trim_ws(F.col("__text")) != "")
    )
    first = lines.groupBy("upload_id").agg(F.min("line_no").alias("__first"))
    cells = F.transform(F.split("__text", ","), lambda c: trim_ws(c))
    parsed = lines.join(first, "upload_id").select(
        "upload_id",
        "line_no",
        cells.alias("__cells"),
        (F.col("line_no") == F.col("__first")).alias("__is_first"),
    )
    header_like = F.exists("__cells", lambda c: ~c.rlike(r"^[+-]?\d"))
    year = leading_int(F.get("__cells", 0))
    n = F.size("__cells")
    out = parsed.where(~(F.col("__is_first") & header_like)).select(
        "upload_id",
        "line_no",
        F.when(year.between(-2147483648, 2147483647), year).cast("int").alias("year"),
        prefix_number(F.get("__cells", 1)).alias("value"),
        F.when(n < 3, F.lit(1)).otherwise(F.coalesce(leading_int(F.get("__cells", 2)), F.lit(0))).cast("long").alias("count"),
        n.alias("__n"),
    )
    return out.where((F.col("__n") >= 2) & F.col("year").isNotNull()).drop("__n")
