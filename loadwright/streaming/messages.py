"""Streaming reports over the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions import name_key
from loadwright.functions.time import as_event_time, from_event_time
from loadwright.functions.status import FAILED
from loadwright.operators.ingest import MESSAGE_SCHEMA, RUN_SCHEMA
from loadwright.operators.loads import Warehouse
from loadwright.streaming.common import file_stream, publish_each_batch, run_until_caught_up

ALERT_TYPES = (120, 110)


def error_counts(messages: DataFrame, allowed_lateness: str | None = None) -> DataFrame:
    """Hourly counts of error (120) and warning (110) messages per event name, for a stream.

    Each ``event_message_id`` counts once. Without ``allowed_lateness`` every
    row counts in its hour however late it arrives, which keeps every id seen
    in state. With it, ids are forgotten once the watermark passes them, so
    the state stays bounded, and a repeat arriving later than that bound
    would count again. The per-hour counts themselves are few (hours times
    event names) and are kept either way. Watermarks need a zoned timestamp,
    so the wall-clock time is carried as UTC for that purpose.
    """
    rows = messages.where(F.col("message_type").isin(*ALERT_TYPES))
    if allowed_lateness:
        rows = (
            rows.withColumn("_event_time", as_event_time("message_time"))
            .withWatermark("_event_time", allowed_lateness)
            .dropDuplicatesWithinWatermark(["event_message_id"])
        )
        counts = rows.groupBy(F.window("_event_time", "1 hour"), "event_name").agg(F.count(F.lit(1)).alias("messages"))
        return counts.select(
            F.struct(from_event_time("window.start").alias("start"), from_event_time("window.end").alias("end")).alias("window"),
            "event_name", "messages",
        )
    rows = rows.dropDuplicates(["event_message_id"])
    return rows.groupBy(F.window("message_time", "1 hour"), "event_name").agg(F.count(F.lit(1)).alias("messages"))


def _shape_counts(batch: DataFrame) -> DataFrame:
    return batch.select(F.col("window.start").alias("window_start"), "event_name", "messages")


def stream_error_counts(
    spark: SparkSession,
    messages_folder: str,
    wh: Warehouse,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> DataFrame:
    """Maintain ``monitoring.error_counts`` from message files; return it once caught up."""
    stream = file_stream(spark, messages_folder, MESSAGE_SCHEMA, file_glob, max_files_per_trigger)
    writer = (
        error_counts(stream).writeStream.outputMode("complete")
        .foreachBatch(publish_each_batch(wh, "monitoring", "error_counts", _shape_counts))
        .option("checkpointLocation", checkpoint)
    )
    wh.ensure_namespace("monitoring")
    run_until_caught_up(writer, trigger)
    return wh.read("monitoring", "error_counts")


def error_alerts(runs: DataFrame, messages: DataFrame) -> DataFrame:
    """``OnError`` messages of failed runs, joining two streams.

    Both sides are deduplicated by id and held in join state, so a message
    that arrives before its run still alerts once the run arrives, and each
    message alerts once.
    """
    failed = runs.where(F.col("status") == FAILED).select("execution_id", "package_name").dropDuplicates(["execution_id"])
    errors = messages.where(name_key("event_name") == "onerror").select(
        "event_message_id", "operation_id", "message_time", "message"
    ).dropDuplicates(["event_message_id"])
    return errors.join(failed, errors.operation_id == failed.execution_id).select(
        "event_message_id", "execution_id", "package_name", "message_time", "message"
    )


def stream_error_alerts(
    spark: SparkSession,
    runs_folder: str,
    messages_folder: str,
    output: str,
    checkpoint: str,
    runs_glob: str | None = None,
    messages_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> DataFrame:
    """Append alerts to Parquet files at ``output``; return every alert written so far.

    The file sink commits each batch to its log exactly once, so a restart
    neither loses nor repeats alerts.
    """
    runs = file_stream(spark, runs_folder, RUN_SCHEMA, runs_glob, max_files_per_trigger)
    messages = file_stream(spark, messages_folder, MESSAGE_SCHEMA, messages_glob, max_files_per_trigger)
    writer = (
        error_alerts(runs, messages).writeStream.format("parquet").outputMode("append")
        .option("path", output).option("checkpointLocation", checkpoint)
    )
    run_until_caught_up(writer, trigger)
    return spark.read.parquet(output)
