"""Manual corrections of yearly tables: imports plus manual additions, and ordered edit logs.

Edits of one table must be applied in time order, since a move reads the row an earlier edit left.
A stretch of edits is summed up as changes per year, and the changes of neighbouring stretches
combine into one. So Spark works on all parts of a long log at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.session import ship_package, shuffle_partitions

EDIT_OPS = ("insert", "update", "override", "delete", "move", "clear")

FOLDED_SCHEMA = (
    "upload_id long, year int, value double, count long, last_edit_id long, "
    "manual boolean, manual_diff double, manual_pct double"
)


def valid_edits(edits: DataFrame) -> DataFrame:
    """Distinct edits that can be applied.

    Invalid: null year (except clear); null value for insert, update or override; a negative
    count; a move without target year; an unknown operation.
    """
    e = edits.dropDuplicates(["edit_id"])
    op = F.col("op")
    ok = (
        op.isin(*EDIT_OPS)
        & (F.col("year").isNotNull() | (op == "clear"))
        & (F.col("value").isNotNull() | ~op.isin("insert", "update", "override"))
        & (F.col("count").isNull() | (F.col("count") >= 0))
        & (F.col("to_year").isNotNull() | (op != "move"))
    )
    return e.where(ok)


def last_writes(imports: DataFrame, edits: DataFrame) -> DataFrame:
    """Upsert imported rows then valid manual inserts; per table and year the last write wins.

    Imports apply in line order, manual rows in order of (edited_at, edit_id). A null manual
    count means 1. Columns: upload_id, year, value, count, manual.
    """
    imp = imports.select(
        "upload_id", "year", "value", "count",
        F.lit(False).alias("manual"),
        F.struct(F.lit(0).alias("phase"), F.col("line_no").alias("a"), F.lit(None).cast("timestamp_ntz").alias("t"), F.lit(0).cast("long").alias("b")).alias("__order"),
    )
    man = valid_edits(edits).where(F.col("op") == "insert").select(
        "upload_id", "year", "value", F.coalesce("count", F.lit(1)).cast("long").alias("count"),
        F.lit(True).alias("manual"),
        F.struct(F.lit(1).alias("phase"), F.lit(0).cast("long").alias("a"), F.col("edited_at").alias("t"), F.col("edit_id").alias("b")).alias("__order"),
    )
    both = imp.unionByName(man)
    win = both.groupBy("upload_id", "year").agg(
        F.max_by(F.struct("value", "count", "manual"), "__order").alias("__w")
    )
    return win.select("upload_id", "year", "__w.value", "__w.count", "__w.manual")


def _patched(row: dict, patch: dict) -> dict:
    """``row`` as a later override leaves it: its count stays."""
    return {**row, **{k: patch[k] for k in ("value", "last_edit_id", "manual", "manual_diff", "manual_pct")}} if patch["manual"] else row


class YearChanges:
    """What a stretch of edits does to any yearly table, whatever rows the table has before it.

    ``years`` lists for each year touched the rows that may stand there afterwards; the first that
    exists does. A row with an ``origin`` is the one that stood at that year before the stretch, if any,
    perhaps overridden; a row without one was set by the stretch and always exists. The size is
    bounded by the years touched, however long the stretch.
    """

    def __init__(self, cleared: bool = False, years: dict[int, list[dict]] | None = None):
        self.cleared, self.years = cleared, years or {}

    def rows(self, year: int) -> list[dict]:
        untouched = [] if self.cleared else [dict.fromkeys(_ROW_FIELDS) | {"origin": year, "manual": False}]
        return self.years.get(year, untouched)

    def apply(self, edit: dict) -> None:
        op, year = edit["op"], edit["year"]
        kept = [] if op in ("insert", "update") else self.rows(year)
        if op in ("insert", "update", "override"):
            manual = op == "override"
            count = 1 if manual or edit["count"] is None else edit["count"]
            figures = (edit["diff"], edit["pct"]) if manual else (None, None)
            new = dict(zip(_ROW_FIELDS, (None, edit["value"], count, edit["edit_id"], manual, *figures)))
            self.years[year] = _until_certain([*(_patched(row, new) for row in kept), new])
        elif op == "delete":
            self.years[year] = []
        elif op == "move" and edit["to_year"] != year:
            self.years[edit["to_year"]] = _until_certain([*kept, *self.rows(edit["to_year"])])
            self.years[year] = []
        elif op == "clear":
            self.cleared, self.years = True, {}

    def then(self, later: YearChanges) -> YearChanges:
        """Both stretches as one."""
        years = {} if later.cleared else dict(self.years)
        for year, rows in later.years.items():
            found = ([row] if row["origin"] is None else [_patched(r, row) for r in self.rows(row["origin"])] for row in rows)
            years[year] = _until_certain([r for part in found for r in part])
        return YearChanges(self.cleared or later.cleared, years)


def _until_certain(rows: list[dict]) -> list[dict]:
    """The rows up to the first that exists in any case."""
    certain = next((i for i, row in enumerate(rows) if row["origin"] is None), len(rows))
    return rows[: certain + 1]


_ROW_FIELDS = ("origin", "value", "count", "last_edit_id", "manual", "manual_diff", "manual_pct")
_ROW_TYPE = "array<struct<origin int, value double, count long, last_edit_id long, manual boolean, manual_diff double, manual_pct double>>"
_CHANGES = f"upload_id long, edited_at timestamp_ntz, edit_id long, cleared boolean, years array<struct<year int, rows {_ROW_TYPE}>>"


def _summarised(schema: pa.Schema):
    """One row of changes for each table whose edits (sorted) a partition holds; ``edit_id`` is the first edit's."""

    def summarised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, changes = None, YearChanges()
        for edit in (row for batch in batches for row in batch.to_pylist()):
            if first is not None and first["upload_id"] != edit["upload_id"]:
                yield _changes_row(first, changes, schema)
                first, changes = None, YearChanges()
            first = first or edit
            changes.apply(edit)
        if first is not None:
            yield _changes_row(first, changes, schema)

    return summarised


def _changes_row(first: dict, changes: YearChanges, schema: pa.Schema) -> pa.RecordBatch:
    years = [{"year": year, "rows": rows} for year, rows in changes.years.items()]
    return pa.RecordBatch.from_pylist([{**{k: first[k] for k in ("upload_id", "edited_at", "edit_id")}, "cleared": changes.cleared, "years": years}], schema)


def _merged(schema: pa.Schema):
    """The rows of one table after all its stretches; the first holds the table as it was."""

    def merged(stretches: pa.Table) -> pa.Table:
        total = YearChanges(cleared=True)
        for row in sorted(stretches.to_pylist(), key=lambda r: (r["edited_at"] is not None, r["edited_at"], r["edit_id"])):
            total = total.then(YearChanges(row["cleared"], {y["year"]: y["rows"] for y in row["years"]}))
        upload = stretches.column("upload_id")[0].as_py()
        left = [{**rows[0], "upload_id": upload, "year": year} for year, rows in total.years.items() if rows]
        return pa.Table.from_pylist(left, schema)

    return merged


def apply_edits(initial: DataFrame, edits: DataFrame) -> DataFrame:
    """Each table of ``initial`` after its valid edits, in order of ``edited_at`` and ``edit_id``.

    ``initial``: upload_id, year, value, count. Result schema: ``FOLDED_SCHEMA``. ``last_edit_id`` is the
    last edit that set the row's value; a move only relabels the row. A log is cut into stretches by
    time, each summed up in a task of its own as changes per year; only those summaries, as many as
    the log has partitions at most, are merged per table.
    """
    spark = initial.sparkSession
    ship_package(spark)
    schema, result = (to_arrow_schema(StructType.fromDDL(ddl)) for ddl in (_CHANGES, FOLDED_SCHEMA))
    order = ["upload_id", "edited_at", "edit_id"]
    log = valid_edits(edits).select(*order, "op", F.col("year").cast("int"), F.col("to_year").cast("int"), "value", F.col("count").cast("long"), "diff", "pct")
    stretches = log.repartitionByRange(shuffle_partitions(spark), *order).sortWithinPartitions(*order).mapInArrow(_summarised(schema), _CHANGES)
    row = F.struct(
        F.lit(None).cast("int").alias("origin"), F.col("value").cast("double").alias("value"), F.col("count").cast("long").alias("count"),
        F.lit(None).cast("long").alias("last_edit_id"), F.lit(False).alias("manual"), F.lit(None).cast("double").alias("manual_diff"), F.lit(None).cast("double").alias("manual_pct"),
    )
    years = F.collect_list(F.struct(F.col("year").cast("int").alias("year"), F.array(row).alias("rows")))
    before = initial.groupBy(F.col("upload_id").cast("long").alias("upload_id")).agg(years.alias("years"))
    before = before.select("upload_id", F.lit(None).cast("timestamp_ntz").alias("edited_at"), F.lit(None).cast("long").alias("edit_id"), F.lit(True).alias("cleared"), "years")
    return before.union(stretches).groupBy("upload_id").applyInArrow(_merged(result), FOLDED_SCHEMA)


def recompute_changes(folded: DataFrame) -> DataFrame:
    """diff and pct against the previous remaining year; manual rows keep their own figures."""
    prev = F.lag("value", 1).over(Window.partitionBy("upload_id").orderBy("year"))
    diff = F.when(F.col("value").isNotNull() & prev.isNotNull(), F.col("value") - prev)
    pct = F.when(diff.isNotNull() & (prev != 0), diff * 100 / F.abs(prev))
    return folded.select(
        "upload_id", "year", "value", "count",
        F.when(F.col("manual"), F.col("manual_diff")).otherwise(diff).alias("diff"),
        F.when(F.col("manual"), F.col("manual_pct")).otherwise(pct).alias("pct"),
        "manual",
    )
