"""Stream raw readings into a typed table and a quarantine table, each reading once.

A reading may be delivered again, even days later; only its first arrival counts. Within a
micro-batch the earliest delivery of each id is kept; ids already committed by earlier batches
are dropped with a left-anti join on ``obs_id`` (only the id column is read). Typed rows and
quarantined rows are written as the batch's partitions of two tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.merging import only_writer, read_partitioned, replace_partitions
from tidemark.sources.observations import classify_readings, quarantined_readings, typed_readings
from tidemark.streaming.common import batch_partition_writer, committed, run_available

OBSERVATIONS_SCHEMA = (
    "obs_id bigint, series_id string, obs_time string, value string, source_file string, "
    "line_no bigint, received_at timestamp_ntz"
)
TYPED_SCHEMA = "obs_id bigint, series_id string, ts timestamp_ntz, value double, line_no bigint, received_at timestamp_ntz"
QUARANTINE_SCHEMA = "obs_id bigint, series_id string, obs_time string, value string, reason string"


def observation_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Landed reading files as a stream, a bounded number of files per micro-batch."""
    return (
        spark.readStream.schema(OBSERVATIONS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )


def new_readings(spark: SparkSession, batch: DataFrame, batch_id: int, seen_dirs: list[tuple[str, str]]) -> DataFrame:
    """First deliveries in ``batch`` of ids not committed by an earlier batch, classified."""
    seen = None
    for path, schema in seen_dirs:
        ids = committed(spark, path, schema, before=batch_id).select("obs_id")
        seen = ids if seen is None else seen.unionByName(ids)
    classified = classify_readings(batch)
    return classified.join(seen, "obs_id", "left_anti") if seen is not None else classified


def run_observations_ingest(
    spark: SparkSession, landing_dir: str, typed_dir: str, quarantine_dir: str, checkpoint_dir: str,
    files_per_batch: int = 1,
) -> None:
    """Type every newly landed reading into ``typed_dir`` or ``quarantine_dir``."""

    def ingest(batch: DataFrame, batch_id: int) -> None:
        fresh = new_readings(spark, batch, batch_id, [(typed_dir, TYPED_SCHEMA), (quarantine_dir, QUARANTINE_SCHEMA)])
        fresh = fresh.persist()
        batch_partition_writer(typed_readings(fresh), typed_dir, batch_id)
        batch_partition_writer(quarantined_readings(fresh), quarantine_dir, batch_id)
        fresh.unpersist()

    stream = observation_stream(spark, landing_dir, files_per_batch)
    run_available(stream.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint_dir))


def typed_table(spark: SparkSession, typed_dir: str) -> DataFrame:
    """The typed readings committed so far."""
    return committed(spark, typed_dir, TYPED_SCHEMA).drop("batch_id")


def quarantine_table(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """The quarantined readings committed so far."""
    return committed(spark, quarantine_dir, QUARANTINE_SCHEMA).drop("batch_id")


READINGS_SCHEMA = "obs_id bigint, series_id string, ts timestamp_ntz, value double, month string"
DAILY_SCHEMA = "series_id string, ds date, n bigint, mean double"


def run_daily_means(
    spark: SparkSession, landing_dir: str, readings_dir: str, daily_dir: str, checkpoint_dir: str,
    files_per_batch: int = 1,
) -> None:
    """Maintain per-series daily means from streamed readings, each id once.

    Every batch keeps its readings by month, then computes the months it has readings of anew from
    all readings kept there. So late readings count on their own day, and a batch that runs again
    changes nothing.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        fresh = new_readings(spark, batch, batch_id, [(readings_dir, READINGS_SCHEMA)])
        month = F.when(F.col("value").isNotNull(), F.date_format("ts", "yyyy-MM")).alias("month")  # null: not usable
        kept = fresh.select("obs_id", "series_id", "ts", "value", month).persist()
        batch_partition_writer(kept, readings_dir, batch_id, "month")
        months = [r["month"] for r in kept.select("month").where("month IS NOT NULL").distinct().collect()]
        kept.unpersist()
        touched = committed(spark, readings_dir, READINGS_SCHEMA, before=batch_id + 1).where(F.col("month").isin(months))
        days = touched.groupBy("month", "series_id", F.to_date("ts").alias("ds")).agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"))
        with only_writer(spark, daily_dir, owner=checkpoint_dir):
            replace_partitions(days, daily_dir, "month")

    stream = observation_stream(spark, landing_dir, files_per_batch)
    run_available(stream.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint_dir))


def daily_means_table(spark: SparkSession, daily_dir: str) -> DataFrame:
    """Per series and day with readings: distinct readings and their mean value."""
    return read_partitioned(spark, daily_dir, DAILY_SCHEMA, "month").drop("month")
