"""Text parsing, year-over-year tables and the manual edit log."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tidemark.functions.csvtext import csv_cells, well_formed
from tidemark.functions.parsing import leading_int, parse_time_text, prefix_number, strict_number
from tidemark.operators import year_edits as YE
from tidemark.operators import yoy as Y
from tidemark.sources.yearly_text import parse_yearly_lines


def one_col(spark, values, ddl="s string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_strict_and_prefix_numbers(spark):
    df = one_col(spark, ["1,234", "12abc", " 7 ", "1e3", "1d", "NaN", "Infinity", "-0.5", None, "", "\t3.25\n"])
    out = df.select(strict_number("s").alias("a"), prefix_number("s").alias("b")).collect()
    assert [r.a for r in out] == [None, None, 7.0, 1000.0, None, None, None, -0.5, None, None, 3.25]
    assert [r.b for r in out] == [1.0, 12.0, 7.0, 1000.0, 1.0, None, None, -0.5, None, None, 3.25]


def test_time_forms(spark):
    texts = [
        "2023-12-25", "2023-12-25 10:11", "2023-12-25T10:11:12", " 2023-01-02 03:04:05 ",
        "12/25/2023 10:00", "01/02/2023", "25/12/23", "25/12/2023", "31.12.25", "5-6-2021", "7 8 22",
        "2021-02-30", "0000-00-00", "31/02/2021", "2023", "20230101", "yesterday", "", None, "13/13/2020",
    ]
    got = [r[0] for r in one_col(spark, texts).select(parse_time_text("s")).collect()]
    d = dt.datetime
    assert got == [
        d(2023, 12, 25), d(2023, 12, 25, 10, 11), d(2023, 12, 25, 10, 11, 12), d(2023, 1, 2, 3, 4, 5),
        d(2023, 12, 25, 10), d(2023, 1, 2), d(2023, 12, 25), d(2023, 12, 25), d(2025, 12, 31), d(2021, 6, 5), d(2022, 8, 7),
        None, None, None, None, None, None, None, None, None,
    ]


def test_leading_int(spark):
    got = [r[0] for r in one_col(spark, ["2019-06-28", " 42x", "x", "-3", None]).select(leading_int("s")).collect()]
    assert got == [2019, 42, None, -3, None]


def test_csv_cells(spark):
    lines = ['a,b,c', ' x , "y, z" ,w', '"he said ""hi""",2', ',lead', 'trail,', '"open, never closed', 'plain"quote,1']
    out = one_col(spark, lines).select(csv_cells(F.col("s")).alias("c"), well_formed(F.col("s")).alias("ok")).collect()
    assert out[0].c == ["a", "b", "c"]
    assert out[1].c == ["x", '"y', 'z"', "w"]  # a quote after a space does not start a quoted cell
    assert out[2].c == ['he said "hi"', "2"]
    assert out[3].c == ["", "lead"] and out[4].c == ["trail", ""]
    assert [r.ok for r in out] == [True, True, True, True, True, False, True]


def test_quoted_cell_keeps_comma(spark):
    r = one_col(spark, ['1,"a, b",2']).select(csv_cells(F.col("s")).alias("c")).first()
    assert r.c == ["1", "a, b", "2"]


def test_month_day_span_rolls_forward(spark):
    days = [dt.datetime(2023, 2, 1), dt.datetime(2023, 2, 28, 23), dt.datetime(2023, 3, 1, 12), dt.datetime(2023, 3, 2), dt.datetime(2024, 2, 29)]
    df = spark.createDataFrame([("s", t, 1.0, i, i) for i, t in enumerate(days)], "series_id string, ts timestamp_ntz, value double, line_no long, obs_id long")
    out = {r.year: r["count"] for r in Y.yearly_aggregate(df, ["series_id"], 2023, 2024, span=("02-01", "02-29")).collect()}
    assert out == {2023: 3, 2024: 1}
    empty = {r.year: r["count"] for r in Y.yearly_aggregate(df, ["series_id"], 2023, 2023, span=("03-05", "02-01")).collect()}
    assert empty == {2023: 0}


def test_yearly_range_must_not_be_empty(spark):
    df = spark.createDataFrame([("s", dt.datetime(2020, 1, 1), 1.0, 1, 1)], "series_id string, ts timestamp_ntz, value double, line_no long, obs_id long")
    with pytest.raises(ValueError):
        Y.yearly_aggregate(df, ["series_id"], 2024, 2019)


def test_yoy_sample_and_last_tiebreak(spark):
    rows = [("s", dt.datetime(y, 6, 1), v, 1, i) for i, (y, v) in enumerate([(2019, 100.0), (2020, 120.0), (2021, 140.0), (2022, 150.0), (2023, 170.0)])]
    rows += [("s", dt.datetime(2023, 6, 1), 999.0, 0, 99)]  # same time, lower line number: not the last
    df = spark.createDataFrame(rows, "series_id string, ts timestamp_ntz, value double, line_no long, obs_id long")
    yearly = Y.yearly_aggregate(df, ["series_id"], 2019, 2024)
    lasts = {r.year: r.last for r in yearly.collect()}
    assert lasts[2023] == 170.0 and lasts[2024] is None
    base = df.where(F.col("obs_id") != 99)
    table = Y.yoy_change(Y.yearly_aggregate(base, ["series_id"], 2019, 2024).select("series_id", "year", F.col("avg").alias("value"), "count"), ["series_id"])
    out = {r.year: r for r in Y.yoy_text(table).collect()}
    assert out[2019].diff is None and out[2020].diff == 20.0
    assert out[2021].pct == pytest.approx(16.666667, abs=1e-6) and out[2021].pct_text == "16.67%"
    assert out[2024]["count"] == 0 and out[2024].value_text == "" and out[2024].diff_text == "-"
    assert out[2020].value_text == "120" and out[2022].diff_text == "10"


def test_number_text(spark):
    df = spark.createDataFrame([(1234.5,), (20.0,), (-1234567.891,), (0.004,)], "v double")
    out = [r[0] for r in df.select(Y.grouped_2dp(F.col("v"))).collect()]
    assert out == ["1,234.5", "20", "-1,234,567.89", "0"]


def test_change_rules(spark):
    df = spark.createDataFrame([("a", 1, -50.0), ("a", 2, -25.0), ("b", 1, 0.0), ("b", 2, 5.0)], "k string, year int, value double")
    out = {(r.k, r.year): (r.diff, r.pct) for r in Y.yoy_change(df, ["k"]).collect()}
    assert out[("a", 2)] == (25.0, 50.0)
    assert out[("b", 2)] == (5.0, None)


def test_preaggregated_values(spark):
    df = spark.createDataFrame([(300.0, 3), (300.0, 0)], "v double, c long")
    avg, cnt = Y.preaggregated_values(F.col("v"), F.col("c"))
    assert [(r[0], r[1]) for r in df.select(avg, cnt).collect()] == [(100.0, 3), (300.0, 1)]


def test_yearly_text_parsing(spark):
    lines = ["Year,Value,Count\r", "2019,300,3", "2020, 12abc ,x", "2021-06-28,-5", "", "2019,400,0", "label", "2022"]
    df = spark.createDataFrame([(1, "u", i + 1, l, dt.datetime(2024, 1, 1)) for i, l in enumerate(lines)], "upload_id long, dataset string, line_no long, line string, uploaded_at timestamp_ntz")
    out = [(r.line_no, r.year, r.value, r["count"]) for r in parse_yearly_lines(df).orderBy("line_no").collect()]
    assert out == [(2, 2019, 300.0, 3), (3, 2020, 12.0, 0), (4, 2021, -5.0, 1), (6, 2019, 400.0, 0)]


def test_headerless_upload_keeps_first_line(spark):
    df = spark.createDataFrame([(1, "u", 1, "2019,10", dt.datetime(2024, 1, 1))], "upload_id long, dataset string, line_no long, line string, uploaded_at timestamp_ntz")
    assert parse_yearly_lines(df).count() == 1


EDIT_DDL = "edit_id long, upload_id long, op string, year int, to_year int, value double, count long, diff double, pct double, edited_at timestamp_ntz"


def edits_df(spark, rows):
    t0 = dt.datetime(2024, 1, 1)
    full = [(i + 1, u, op, y, ty, v, c, d, p, t0 + dt.timedelta(minutes=i)) for i, (u, op, y, ty, v, c, d, p) in enumerate(rows)]
    return spark.createDataFrame(full, EDIT_DDL)


def initial_df(spark, rows):
    return spark.createDataFrame(rows, "upload_id long, year int, value double, count long")


def test_edit_log_semantics(spark):
    init = initial_df(spark, [(1, 2019, 100.0, 1), (1, 2020, 120.0, 1), (1, 2021, 140.0, 1), (1, 2022, 150.0, 1), (1, 2023, 170.0, 1)])
    edits = edits_df(spark, [
        (1, "delete", 2021, None, None, None, None, None),
        (1, "update", 2019, None, 90.0, None, None, None),
        (1, "override", 2023, None, 175.0, None, 5.5, 3.3),
        (1, "move", 2020, 2030, None, None, None, None),
        (1, "insert", 2024, None, None, 3, None, None),       # invalid: no value
        (1, "insert", 2025, None, 10.0, -1, None, None),      # invalid: negative count
        (1, "move", 2099, 2000, None, None, None, None),      # absent year: nothing happens
        (2, "insert", 2020, None, 7.0, None, None, None),     # a table without imported rows
    ])
    folded = YE.apply_edits(init, edits)
    out = {(r.upload_id, r.year): r for r in folded.collect()}
    assert sorted(out) == [(1, 2019), (1, 2022), (1, 2023), (1, 2030), (2, 2020)]
    assert (out[(1, 2019)].value, out[(1, 2019)]["count"], out[(1, 2019)].last_edit_id) == (90.0, 1, 2)
    assert out[(1, 2030)].value == 120.0 and out[(1, 2030)].last_edit_id is None  # moved, not set
    assert out[(1, 2022)].last_edit_id is None
    assert (out[(2, 2020)].value, out[(2, 2020)]["count"]) == (7.0, 1)
    changes = {(r.upload_id, r.year): r for r in YE.recompute_changes(folded).collect()}
    assert changes[(1, 2022)].diff == 60.0  # compared with 2019, the previous remaining year
    assert (changes[(1, 2023)].diff, changes[(1, 2023)].pct, changes[(1, 2023)].manual) == (5.5, 3.3, True)


def test_deleted_year_recalculation_example(spark):
    init = initial_df(spark, [(1, 2019, 100.0, 1), (1, 2020, 120.0, 1), (1, 2021, 140.0, 1), (1, 2022, 150.0, 1), (1, 2023, 170.0, 1)])
    edits = edits_df(spark, [(1, "delete", 2021, None, None, None, None, None)])
    out = {r.year: r for r in YE.recompute_changes(YE.apply_edits(init, edits)).collect()}
    assert (out[2022].diff, out[2022].pct) == (30.0, 25.0)


def test_clear_then_insert_and_duplicate_edits(spark):
    init = initial_df(spark, [(1, 2019, 100.0, 1)])
    rows = [(1, "clear", None, None, None, None, None, None), (1, "insert", 2020, None, 5.0, 2, None, None)]
    edits = edits_df(spark, rows)
    edits = edits.unionByName(edits)  # the same edits landed twice
    out = [(r.year, r.value, r["count"]) for r in YE.apply_edits(init, edits).collect()]
    assert out == [(2020, 5.0, 2)]


def folded_one_by_one(initial, edits):
    """Every table's log applied edit by edit: {(table, year): (value, count, last edit, manual, diff, pct)}."""
    rows = {(u, y): (v, c, None, False, None, None) for u, y, v, c in initial}
    for number, (u, op, y, to, v, c, diff, pct) in enumerate(edits, 1):
        if op in ("insert", "update"):
            rows[u, y] = (v, 1 if c is None else c, number, False, None, None)
        elif op == "override":
            rows[u, y] = (v, rows[u, y][1] if (u, y) in rows else 1, number, True, diff, pct)
        elif op == "move" and (u, y) in rows:
            rows[u, to] = rows.pop((u, y))
        elif op == "delete":
            rows.pop((u, y), None)
        elif op == "clear":
            rows = {k: r for k, r in rows.items() if k[0] != u}
    return rows


def test_summed_up_logs_equal_edit_by_edit(spark):
    """Random made-up logs, most of them one table's, over more partitions than a log has stretches by chance."""
    rng = random.Random(12)
    initial = [(u, y, float(rng.randint(1, 99)), rng.randint(1, 9)) for u in (1, 2, 3) for y in rng.sample(range(2000, 2012), 6)]
    edits = []
    for _ in range(1500):
        op = rng.choices(["insert", "update", "override", "delete", "move", "clear"], [2, 2, 4, 3, 9, 0.05])[0]
        year, to = rng.randint(2000, 2011), rng.randint(2000, 2011) if op == "move" else None
        edits.append((rng.choice([1, 1, 1, 2, 4]), op, None if op == "clear" else year, to, float(rng.randint(1, 99)), rng.choice([None, 3]), 1.5, 2.5))
    expected = folded_one_by_one(initial, edits)
    found = YE.apply_edits(initial_df(spark, initial), edits_df(spark, edits).repartition(5)).collect()
    assert len(found) == len(expected) > 10
    assert {(r[0], r[1]): tuple(r)[2:] for r in found} == expected


def test_last_write_wins_across_imports_and_manual_rows(spark):
    imports = spark.createDataFrame([(1, 1, 2019, 10.0, 1), (1, 2, 2019, 11.0, 2), (1, 3, 2020, 5.0, 0)], "upload_id long, line_no long, year int, value double, count long")
    edits = edits_df(spark, [(1, "insert", 2020, None, 6.0, None, None, None), (1, "insert", 2021, None, None, 1, None, None)])
    out = {r.year: (r.value, r["count"], r.manual) for r in YE.last_writes(imports, edits).collect()}
    assert out == {2019: (11.0, 2, False), 2020: (6.0, 1, True)}
