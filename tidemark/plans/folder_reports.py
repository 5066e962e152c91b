"""Reports on a folder of CSV files, every file for itself: yearly comparison, recommendations and a summary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.parsing import parse_time_text, strict_number, trim_ws
from tidemark.operators import evaluate as E
from tidemark.operators import features as FE
from tidemark.operators import forecast as FC
from tidemark.operators import models as M
from tidemark.operators import profiling as PR
from tidemark.operators import recommend as RC
from tidemark.operators import series as S
from tidemark.operators import splits as SP
from tidemark.operators import yoy as Y
from tidemark.operators.common import global_ordinal
from tidemark.operators.trees import GBT_DEFAULT
from tidemark.plans.series_models import PRESET, holdout_forecasts, training_rows
from tidemark.session import cut_lineage, new_run_dir
from tidemark.sources import csv_folder as CF
from tidemark.sources.sinks import write_json, write_parquet
from tidemark.sources.tables import read_table

KEYS = ["file_path"]
MIN_POINTS = 30
MIN_TRAIN_ROWS = 8
#: Row numbers within a file take the lower bits of the ids that are unique over all files.
ROW_BITS = 40


def _cell_at(position: str) -> Column:
    return F.get("cells", F.col(position) - 1)


def _cell_named(name: Column | str) -> Column:
    """The trimmed cell under the first header with this name in any case; null when blank or missing."""
    names = F.transform("header", lambda c: F.lower(trim_ws(c)))
    wanted = F.lit(name) if isinstance(name, str) else F.lower(trim_ws(name))
    cell = trim_ws(F.get("cells", (F.array_position(names, wanted) - 1).cast("int")))
    return F.when(cell != "", cell)


def folder_yoy_report(spark: SparkSession, tables_dir: str, from_year: int = 2019, to_year: int = 2024) -> DataFrame:
    """Yearly average, sum and last value of every dated CSV file, with the change on the previous year."""
    lines = read_table(spark, tables_dir, "csv_lines")
    readings = CF.csv_rows(lines, per_file=PR.detect_date_value_pair(PR.file_profiles(lines))).select(
        *KEYS, "row_no", parse_time_text(_cell_at("date_col_no")).alias("ts"), strict_number(_cell_at("value_col_no")).alias("value")
    ).where("ts IS NOT NULL AND value IS NOT NULL")
    yearly = Y.yearly_aggregate(readings, KEYS, from_year, to_year, tiebreak=("row_no",))
    long = yearly.unpivot([*KEYS, "year", "count"], ["avg", "sum", "last"], "aggregate", "value")
    return Y.yoy_change(long, [*KEYS, "aggregate"]).select(*KEYS, "aggregate", "year", "count", "value", "diff", "pct")


def _numbered(rows: DataFrame, column: str) -> DataFrame:
    """``rows`` with ``<column>_no``: a number for each text of a file, in order of first appearance, unique over all files."""
    number = F.shiftleft(F.col("file_no"), ROW_BITS) + F.min("row_no")
    return rows.join(rows.groupBy("file_no", column).agg(number.alias(column + "_no")), ["file_no", column])


def recommend_by_file(classified: DataFrame, rows: DataFrame) -> DataFrame:
    """Up to 10 unseen items per user of each ratings file, and up to 5 similar items per item of each items file."""
    chosen = classified.where(F.col("kind").isin("ratings", "items")).select(*KEYS, "kind", "text_column")
    chosen = global_ordinal(chosen, "file_path", "file_no")
    routed = rows.join(chosen, KEYS)

    rated = routed.where("kind = 'ratings'").select(
        "file_no", "row_no", _cell_named("user_id").alias("user"), _cell_named("item_id").alias("item"),
        F.coalesce(strict_number(_cell_named("rating")), F.lit(0.0)).alias("rating"),
    ).where("user IS NOT NULL AND item IS NOT NULL")
    rated = cut_lineage(_numbered(_numbered(cut_lineage(rated), "user"), "item"))
    unseen = RC.user_knn_recommend(rated.select(F.col("user_no").alias("user_id"), F.col("item_no").alias("item_id"), "rating"), group_bits=ROW_BITS)

    texts = routed.where("kind = 'items'").select(
        "file_no", "row_no", _cell_named("item_id").alias("item"), F.coalesce(_cell_named(F.col("text_column")), F.lit("")).alias("text")
    ).where("item IS NOT NULL")
    first = texts.groupBy("file_no", "item").agg(F.min("row_no").alias("row_no"), F.min_by("text", "row_no").alias("text"))
    items = cut_lineage(first.withColumn("item_no", F.shiftleft("file_no", ROW_BITS) + F.col("row_no")))
    similar = RC.similar_items(items.select("file_no", F.col("item_no").alias("item_id"), "text"), keys=["file_no"], group_bits=ROW_BITS)

    def named(ids: DataFrame, text: str, out: str) -> DataFrame:
        return ids.select("file_no", F.col(text + "_no").alias(out + "_no"), F.col(text).alias(out)).distinct()

    def told(found: DataFrame, subjects: DataFrame, others: DataFrame) -> DataFrame:
        return found.join(subjects, "subject_id_no").join(others.drop("file_no"), "recommended_id_no")

    unseen = unseen.select(F.col("user_id").alias("subject_id_no"), "rank", F.col("item_id").alias("recommended_id_no"), "score")
    similar = similar.select(F.col("item_id").alias("subject_id_no"), "rank", F.col("similar_item_id").alias("recommended_id_no"), "score")
    both = told(unseen, named(rated, "user", "subject_id"), named(rated, "item", "recommended_id")).unionByName(
        told(similar, named(items, "item", "subject_id"), named(items, "item", "recommended_id"))
    )
    files = chosen.select("file_no", *KEYS, "kind")
    return both.join(files, "file_no").select(*KEYS, "kind", "subject_id", "rank", "recommended_id", "score")


def folder_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unseen items for each user of every ratings file and similar items for each item of every items file."""
    return recommend_by_file(*_stored_classes(spark, tables_dir, new_run_dir(spark, "folder_recommendations")))


def summarise_files(spark: SparkSession, classified: DataFrame, rows: DataFrame, run: str, horizon: int = 30) -> DataFrame:
    """One row per CSV file: its status and sizes, and for a series its holdout errors and forecast.

    Files are keys of the same jobs; a series whose fit fails gets the status 'failed' and stops no
    other. Writes the models, keyed by their source file, and the summaries as JSON with forecasts.
    """
    routed = rows.join(classified, KEYS)
    rating = F.col("kind") == "ratings"
    sizes = routed.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.when(rating, _cell_named("user_id"))).alias("n_users"),
        F.count_distinct(F.when(rating, _cell_named("item_id"))).alias("n_items"),
    )
    dated = routed.where("kind = 'time_series'").select(
        *KEYS, parse_time_text(_cell_at("date_col_no")).alias("ts"), strict_number(_cell_at("value_col_no")).alias("value")
    ).where("ts IS NOT NULL")
    series = spark.read.parquet(write_parquet(S.resample_daily_mean_filled(dated, KEYS), run + "/series"))

    hold = SP.tail_holdout(series, KEYS, horizon)
    complete = training_rows(series, KEYS).join(hold.select(*KEYS, "train_end"), KEYS).where("ds <= train_end")
    hold = hold.join(complete.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("train_rows")), KEYS, "left")
    short = F.when(F.col("n") < MIN_POINTS, "too_few_points").when(F.coalesce("train_rows", F.lit(0)) < MIN_TRAIN_ROWS, "insufficient_features")
    hold = spark.read.parquet(write_parquet(hold.withColumn("reason", short), run + "/holdout"))
    fit = hold.where("reason IS NULL")
    error = F.col("y") - F.col("forecast")
    errors = holdout_forecasts(spark, series, fit, KEYS, run, skip_failures=True).groupBy(*KEYS).agg(
        F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse")
    )
    kept = series.join(fit, KEYS, "left_semi")
    models = M.fit_tree_models(training_rows(kept, KEYS), KEYS, FE.PRESETS[PRESET].columns, GBT_DEFAULT, skip_failures=True)
    models = spark.read.parquet(write_parquet(models, run + "/models"))
    future = M.forecast_with_models(FC.history_state(kept, KEYS, FE.PRESETS[PRESET].history_needed), models, KEYS, PRESET, horizon)
    records = F.sort_array(F.collect_list(F.struct("ds", "forecast"))).alias("forecast_records")
    future = future.groupBy(*KEYS).agg(F.avg("forecast").alias("forecast_mean"), records)
    scored = errors.join(future, KEYS).join(E.recent_mean(kept, KEYS, 30), KEYS)

    trend = E.trend_label(F.col("recent_mean"), F.col("forecast_mean"))
    told = E.trend_sentence(F.col("n_points"), F.col("recent_mean"), F.col("forecast_mean"), trend)
    is_series, readable = F.col("kind") == "time_series", F.col("kind") != "unreadable"
    status = (
        F.when(~readable, "unreadable").when(is_series & F.col("reason").isNotNull(), F.col("reason"))
        .when(is_series & F.col("mae").isNull(), "failed").otherwise("ok")
    )
    n_rows = F.when(readable, F.coalesce("n_rows", F.lit(0)))
    summary = classified.join(sizes, KEYS, "left").join(hold.select(*KEYS, F.col("n").alias("n_points"), "reason"), KEYS, "left")
    summary = summary.join(scored, KEYS, "left").select(
        *KEYS, "dataset", "kind", status.alias("status"), n_rows.alias("n_rows"), "n_points",
        F.when(rating, F.coalesce("n_users", F.lit(0))).alias("n_users"),
        F.when(rating, F.coalesce("n_items", F.lit(0))).when(F.col("kind") == "items", n_rows).alias("n_items"),
        "mae", "rmse", "recent_mean", "forecast_mean",
        F.when(F.col("mae").isNotNull(), F.concat_ws(" ", told, E.error_sentence(F.col("mae"), F.col("rmse")), F.concat(F.lit("Trend: "), trend, F.lit(".")))).alias("explanation"),
        "forecast_records",
    )
    summary = spark.read.parquet(write_parquet(summary, run + "/summary"))
    write_json(summary, run + "/summaries")
    return summary.drop("forecast_records")


def _stored_classes(spark: SparkSession, tables_dir: str, run: str) -> tuple[DataFrame, DataFrame]:
    lines = read_table(spark, tables_dir, "csv_lines")
    classified = spark.read.parquet(write_parquet(PR.classify_datasets(PR.file_profiles(lines)), run + "/classified"))
    return classified, CF.csv_rows(lines)


def folder_analysis_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status, sizes, and for series the holdout error, forecast mean and explanation of every CSV file."""
    run = new_run_dir(spark, "folder_analysis_summary")
    return summarise_files(spark, *_stored_classes(spark, tables_dir, run), run)


def folder_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route every CSV file to its processor: summaries of all files, with the number of recommendations made.

    The recommendations of ratings and items files are written beside the summaries.
    """
    run = new_run_dir(spark, "folder_analysis")
    classified, rows = _stored_classes(spark, tables_dir, run)
    made = spark.read.parquet(write_parquet(recommend_by_file(classified, rows), run + "/recommendations"))
    counts = made.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n_recommendations"))
    return summarise_files(spark, classified, rows, run).join(counts, KEYS, "left")
