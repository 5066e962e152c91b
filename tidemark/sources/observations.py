"""Typing of raw readings: one row per reading id, parsed time and value, or a quarantine reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.parsing import parse_time_text, prefix_number, strict_number
from tidemark.operators.common import first_by_order

TYPED_COLUMNS = ["obs_id", "series_id", "ts", "value", "line_no", "received_at"]


def first_deliveries(raw: DataFrame) -> DataFrame:
    """One row per ``obs_id``: its earliest delivery (re-deliveries are copies of the reading)."""
    return first_by_order(raw, ["obs_id"], [F.col("received_at").asc()])


def classify_readings(raw: DataFrame) -> DataFrame:
    """First deliveries with the parsed ``ts`` and ``value`` (null where a cell fails)."""
    return first_deliveries(raw).select(
        "obs_id",
        "series_id",
        F.col("obs_time"),
        F.col("value").alias("value_text"),
        parse_time_text("obs_time").alias("ts"),
        strict_number("value").alias("value"),
        "line_no",
        "received_at",
    )


def typed_readings(classified: DataFrame) -> DataFrame:
    """Readings whose time and value both parse."""
    return classified.where(F.col("ts").isNotNull() & F.col("value").isNotNull()).select(*TYPED_COLUMNS)


def quarantined_readings(classified: DataFrame) -> DataFrame:
    """Readings that cannot be used, with the cells as stored and why."""
    bad_t, bad_v = F.col("ts").isNull(), F.col("value").isNull()
    reason = (
        F.when(bad_t & bad_v, "bad_time_and_value").when(bad_t, "bad_time").otherwise("bad_value")
    )
    return classified.where(bad_t | bad_v).select(
        "obs_id",
        "series_id",
        "obs_time",
        F.col("value_text").alias("value"),
        reason.alias("reason"),
    )


def parse_observations(raw: DataFrame) -> DataFrame:
    """Typed readings: one row per reading id with both time and value parsed strictly."""
    return typed_readings(classify_readings(raw))


def observation_quarantine(raw: DataFrame) -> DataFrame:
    """Readings whose time or value does not parse, with the reason."""
    return quarantined_readings(classify_readings(raw))


def value_parse_modes(raw: DataFrame, column: str = "value") -> DataFrame:
    """Per distinct raw text: its strict and prefix readings and how many rows carry it."""
    counted = raw.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("raw")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return counted.select(
        "raw", strict_number("raw").alias("strict"), prefix_number("raw").alias("prefix"), "n"
    )
