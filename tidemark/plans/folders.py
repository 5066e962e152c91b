"""Jobs over the lines of CSV files landed in a folder tree: listing, generic reading, type
detection, classification and per-dataset summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import profiling as PR
from tidemark.session import cut_lineage
from tidemark.sources import csv_folder as CF
from tidemark.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "csv_lines")


def list_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every CSV file once, with its dataset name and line count."""
    return CF.list_datasets(_lines(spark, tables_dir))


def raw_csv_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header names and untyped string cells of every readable CSV file."""
    return CF.raw_cells(CF.csv_rows(_lines(spark, tables_dir)))


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 500) -> DataFrame:
    """The first ``n`` data rows of every readable CSV file, in file order."""
    return CF.raw_cells(CF.csv_rows(_lines(spark, tables_dir), first=n))


def flatten_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header names per CSV file, two-level price headers flattened to names such as Close_ABCDE."""
    return CF.flatten_headers(_lines(spark, tables_dir))


def _profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.file_profiles(_lines(spark, tables_dir))


def column_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per readable file and column: data rows, non-blank cells, cells that parse as dates and as strict numbers."""
    return PR.column_profiles(_profiles(spark, tables_dir))


def detect_date_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's date column: by name, else a mostly-dated first column, else the most dated column, else column 1."""
    return PR.detect_date_columns(_profiles(spark, tables_dir))


def detect_date_value_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A date and a value column for year-over-year use: the last column of each kind passing a quarter of the rows."""
    return PR.detect_date_value_pair(_profiles(spark, tables_dir))


def select_target_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's measure column: the first close-price name present, else the first other numeric column."""
    names = CF.flatten_headers(_lines(spark, tables_dir)).where("two_level")
    return PR.select_target_column(_profiles(spark, tables_dir), names)


def classify_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kind of every CSV file (time_series, ratings, items, table, unreadable) with its chosen columns."""
    return PR.classify_datasets(_profiles(spark, tables_dir)).drop("date_col_no", "value_col_no")


def dataset_kind_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of CSV files of each kind."""
    return PR.dataset_kind_counts(classify_datasets(spark, tables_dir))


def dataset_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One overview row per CSV file: kind, name and a size count (grid days, distinct items or rows)."""
    classified = cut_lineage(PR.classify_datasets(_profiles(spark, tables_dir)))  # one row per file
    rows = CF.csv_rows(_lines(spark, tables_dir), per_file=classified.select("file_path", "kind", "date_col_no"))
    return PR.dataset_overview(classified, rows)


def read_series_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed (ts, value) rows of dated files whose first column is the date."""
    return PR.dated_file_rows(CF.csv_rows(_lines(spark, tables_dir)))
