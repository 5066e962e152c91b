"""Reading, profiling and classifying CSV files held as lines."""

from __future__ import annotations

from tidemark.operators import profiling as PR
from tidemark.sources import csv_folder as CF

FILES = {
    "data/raw/sales_a.csv": ["date,amount,unit\r"] + [f"2023-01-{d:02d},{d}.5,kg\r" for d in range(1, 11)] + ["", "  "],
    "data/ratings_b.csv": ["User_ID,Item_ID,Rating", "1,10,4", "2,10,5", "2,11,x"],
    "data/items_c.csv": ["item_id,title,Description", '1,"Lamp, red",A lamp', "2,Chair,"],
    "data/bad_quote.csv": ["a,b", '1,"open'],
    "data/too_wide.csv": ["a,b", "1,2,3"],
    "data/blank.csv": ["   "],
    "data/other/table_d.csv": ["x,y", "1", "2,3"],
    "data/skip.CSV": ["a", "1"],
    "data/quotes_e.csv": ["Price,Close,High", "Ticker,ABCDE,ABCDE", "Date,,", "2023-01-02,5.5,6.0"],
}


def lines_df(spark, twice=True):
    rows = [(path, i + 1, line) for path, lines in FILES.items() for i, line in enumerate(lines)]
    if twice:
        rows.append(("data/ratings_b.csv", 2, "1,10,4"))  # a line landed twice
    return spark.createDataFrame(rows, "file_path string, line_no long, line string")


def test_listing(spark):
    out = {r.file_path: (r.dataset, r.n_lines) for r in CF.list_datasets(lines_df(spark)).collect()}
    assert "data/skip.CSV" not in out
    assert out["data/ratings_b.csv"] == ("ratings_b", 4)
    assert len(out) == 8


def test_readability_and_cells(spark):
    readable = {r.file_path: r.readable for r in PR.file_profiles(lines_df(spark)).collect()}
    unreadable = {"data/bad_quote.csv", "data/too_wide.csv", "data/blank.csv"}
    assert {path for path, ok in readable.items() if not ok} == unreadable and len(readable) == 8
    cells = CF.raw_cells(CF.csv_rows(lines_df(spark)))
    assert not unreadable & {r.file_path for r in cells.collect()}
    items = {(r.row_no, r.col_no): r.cell for r in cells.where("file_path = 'data/items_c.csv'").collect()}
    assert items[(1, 2)] == "Lamp, red" and items[(2, 3)] == ""
    short = {(r.row_no, r.col_no): r.cell for r in cells.where("file_path = 'data/other/table_d.csv'").collect()}
    assert short[(1, 2)] is None and short[(2, 2)] == "3"
    sales = cells.where("file_path = 'data/raw/sales_a.csv' and col_no = 3").collect()
    assert len(sales) == 10 and {r.cell for r in sales} == {"kg"}  # trailing CR removed, blank lines skipped


def classify(spark):
    profiles = PR.file_profiles(lines_df(spark))
    return PR.classify_datasets(profiles), profiles


def test_classification(spark):
    classified, _ = classify(spark)
    out = {r.file_path: (r.kind, r.date_column, r.value_column, r.text_column) for r in classified.collect()}
    assert out["data/raw/sales_a.csv"] == ("time_series", "date", "amount", None)
    assert out["data/ratings_b.csv"][0] == "ratings"
    assert out["data/items_c.csv"] == ("items", None, None, "Description")
    assert out["data/bad_quote.csv"][0] == "unreadable" and out["data/blank.csv"][0] == "unreadable"
    assert out["data/other/table_d.csv"][0] == "table"


def test_detection_and_overview(spark):
    classified, profiles = classify(spark)
    dates = {r.file_path: (r.date_col_no, r.rule) for r in PR.detect_date_columns(profiles).collect()}
    assert dates["data/raw/sales_a.csv"] == (1, "name")
    assert dates["data/ratings_b.csv"] == (1, "default")
    pair = {r.file_path: (r.date_col_no, r.value_col_no) for r in PR.detect_date_value_pair(profiles).collect()}
    assert pair["data/raw/sales_a.csv"] == (1, 2)
    overview = {r.file_path: r["count"] for r in PR.dataset_overview(classified, CF.csv_rows(lines_df(spark), classified)).collect()}
    assert overview["data/raw/sales_a.csv"] == 10 and overview["data/ratings_b.csv"] == 2
    assert overview["data/items_c.csv"] == 2 and overview["data/bad_quote.csv"] is None


def test_two_level_headers(spark):
    heads = {(r.file_path, r.col_no): (r.name, r.two_level) for r in CF.flatten_headers(lines_df(spark)).collect()}
    assert heads[("data/quotes_e.csv", 1)] == ("Date", True)
    assert heads[("data/quotes_e.csv", 2)] == ("Close_ABCDE", True)
    assert heads[("data/items_c.csv", 2)] == ("title", False)
    assert ("data/blank.csv", 1) not in heads


def test_blocks_of_lines_count_as_one_file(spark, monkeypatch):
    """Blank lines first, headers that read like data, and rows over many blocks."""
    texts = ["", " ", "2020-01-01,7", *(f"2020-02-{d:02d},{d}" for d in range(1, 29)), "", "x", "2021-01-01,"]
    lines = spark.createDataFrame([("a/x.csv", i, t) for i, t in enumerate(texts, 1)], "file_path string, line_no long, line string")
    results = []
    for size in (65536, 3):
        monkeypatch.setattr(CF, "BLOCK_LINES", size)
        rows = sorted((r.row_no, r.cells) for r in CF.csv_rows(lines).collect())
        assert rows == sorted((r.row_no, r.cells) for r in CF.csv_rows(lines.union(lines)).collect())
        assert [r for r in rows if r[0] <= 5] == sorted((r.row_no, r.cells) for r in CF.csv_rows(lines, first=5).collect())
        results.append((rows, PR.column_profiles(PR.file_profiles(lines)).orderBy("col_no").collect()))
    assert results[0] == results[1] and [n for n, _ in rows] == list(range(1, 31))
    assert [tuple(r)[1:] for r in results[0][1]] == [(1, "2020-01-01", 30, 30, 29, 0), (2, "7", 30, 28, 0, 28)]


def test_classification_moves_the_lines_once(spark):
    plan = classify(spark)[0]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan ExistingRDD") == 1 and plan.count("Exchange hashpartitioning") <= 3
