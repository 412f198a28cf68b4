"""Reports over the message log.

The log repeats some rows (redelivered copies share an ``event_message_id``)
and one operation can own a large share of all messages. Every report first
projects the few columns it needs, drops the copies by id (a shuffle on the
uniformly spread id), then aggregates per operation with partial
aggregation, so the busy operation collapses to one row per partition before
any join. Over the deduplicated table that ingest writes, pass
``unique=True`` and the deduplicating shuffle is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.functions import message_signature, name_key, week_start_date
from loadwright.functions.status import FAILED
from loadwright.operators.run_analytics import package_names
from loadwright.operators.runs import PACKAGE_COLUMNS, PACKAGE_KEY, with_package_key

FAILURE_EVENTS = ("onerror", "ontaskfailed")
#: Operations with more messages are dealt out to several tasks where messages meet their runs.
BUSY_MESSAGES = 100_000


def unique_messages(messages: DataFrame, *columns: str, unique: bool = False) -> DataFrame:
    """The given columns of the log with one row per ``event_message_id``.

    ``unique=True`` says the log already holds one row per id (the table
    written by :func:`loadwright.operators.ingest.ingest_event_messages`), so
    the deduplicating shuffle is skipped.
    """
    cols = ["event_message_id", *[c for c in columns if c != "event_message_id"]]
    picked = messages.select(*cols)
    return picked if unique else picked.dropDuplicates(["event_message_id"])


def _per_operation(messages: DataFrame, unique: bool = False) -> DataFrame:
    event = name_key("event_name")
    return (
        unique_messages(messages, "operation_id", "event_name", "message_time", unique=unique)
        .groupBy("operation_id")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(event == "onerror").alias("errors"),
            F.count_if(event == "onwarning").alias("warnings"),
            F.min("message_time").alias("first_message_time"),
            F.max("message_time").alias("last_message_time"),
        )
    )


def messages_per_run(runs: DataFrame, messages: DataFrame, unique: bool = False) -> DataFrame:
    """Per run: messages, errors and warnings logged, first and last message time."""
    per_op = _per_operation(messages, unique)
    joined = runs.select("execution_id", "package_name").join(
        per_op, F.col("execution_id") == F.col("operation_id"), "left"
    )
    return joined.select(
        "execution_id",
        "package_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("messages", "errors", "warnings")],
        "first_message_time",
        "last_message_time",
    )


def orphan_messages(runs: DataFrame, messages: DataFrame, unique: bool = False) -> DataFrame:
    """Operations that logged messages but have no run in the run log."""
    per_op = _per_operation(messages, unique)
    ids = runs.select(F.col("execution_id").alias("operation_id"))
    return per_op.join(ids, "operation_id", "left_anti").select(
        "operation_id", "messages", "errors", "first_message_time", "last_message_time"
    )


def error_messages(messages: DataFrame, events: tuple[str, ...] = FAILURE_EVENTS, unique: bool = False) -> DataFrame:
    """Messages with a non-NULL text whose event is one of ``events``, once per id."""
    return unique_messages(
        messages.where(name_key("event_name").isin(*events) & F.col("message").isNotNull()),
        "operation_id", "message_time", "message", unique=unique,
    )


def top_error_messages(messages: DataFrame, k: int = 20, unique: bool = False) -> DataFrame:
    """The ``k`` most frequent error signatures with the runs they hit and when.

    Ties are broken by signature. ``orderBy(...).limit(k)`` plans as a
    per-partition top-k followed by one small merge.
    """
    counted = (
        error_messages(messages, unique=unique)
        .withColumn("signature", message_signature("message"))
        .groupBy("signature")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_distinct("operation_id").alias("operations"),
            F.min("message_time").alias("first_seen"),
            F.max("message_time").alias("last_seen"),
        )
    )
    return counted.orderBy(F.desc("messages"), F.asc("signature")).limit(k)


def error_messages_by_package_week(runs: DataFrame, messages: DataFrame, unique: bool = False) -> DataFrame:
    """Weekly ``OnError`` counts per package, weeks starting on Sunday.

    Errors are counted per operation and week before the join with the run
    log, so a busy operation is one row per week when it reaches the join.
    """
    per_op_week = (
        unique_messages(messages.where(name_key("event_name") == "onerror"), "operation_id", "message_time", unique=unique)
        .groupBy("operation_id", week_start_date("message_time").alias("week_start"))
        .agg(F.count(F.lit(1)).alias("errors"))
    )
    keyed_runs = with_package_key(runs).select(F.col("execution_id").alias("operation_id"), "status", *PACKAGE_KEY)
    per_package = (
        per_op_week.join(keyed_runs, "operation_id")
        .groupBy(*PACKAGE_KEY, "week_start")
        .agg(
            F.sum("errors").alias("errors"),
            F.count(F.lit(1)).alias("runs_with_errors"),
            F.count_if(F.col("status") == FAILED).alias("failed_runs_with_errors"),
        )
    )
    return per_package.join(package_names(runs), PACKAGE_KEY).select(
        *[F.col(f"names.{c}").alias(c) for c in PACKAGE_COLUMNS],
        "week_start", F.col("errors").cast("long").alias("errors"), "runs_with_errors", "failed_runs_with_errors",
    )


def messages_outside_run(runs: DataFrame, messages: DataFrame, unique: bool = False, splits: int = 16) -> DataFrame:
    """Runs that logged messages before they started or after they ended.

    Such messages point to clock skew between hosts or to late delivery. Each
    ``event_message_id`` counts once. Runs still open (no end time) have no
    "after" messages; runs without a start time are left out. One row per run
    with at least one such message: ``execution_id, package_name,
    before_start, after_end, first_message_time, last_message_time``.

    The run of an operation with over :data:`BUSY_MESSAGES` messages is repeated
    ``splits`` times for the join, so that they are dealt out to as many tasks.
    """
    busy = messages.groupBy("operation_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BUSY_MESSAGES)
    busy = F.broadcast(busy.select("operation_id", F.lit(splits).alias("splits")))
    timed = runs.where(F.col("start_time").isNotNull()).select(F.col("execution_id").alias("operation_id"), "package_name", "start_time", "end_time")
    last = F.coalesce("splits", F.lit(1)) - 1
    timed = timed.join(busy, "operation_id", "left").withColumn("split", F.explode(F.sequence(F.lit(0), last))).drop("splits")
    logged = unique_messages(messages, "operation_id", "message_time", unique=unique).join(busy, "operation_id", "left")
    logged = logged.withColumn("split", F.pmod(F.xxhash64("event_message_id"), last + 1).cast("int")).drop("splits")
    # Merged, never broadcast: Spark's estimate of the runs' size is that of their compressed file.
    joined = logged.join(timed.hint("merge"), ["operation_id", "split"])
    early = F.col("message_time") < F.col("start_time")
    late = F.col("end_time").isNotNull() & (F.col("message_time") > F.col("end_time"))
    return (
        joined.groupBy("operation_id", "package_name")
        .agg(
            F.count_if(early).alias("before_start"),
            F.count_if(late).alias("after_end"),
            F.min("message_time").alias("first_message_time"),
            F.max("message_time").alias("last_message_time"),
        )
        .where((F.col("before_start") > 0) | (F.col("after_end") > 0))
        .withColumnRenamed("operation_id", "execution_id")
    )
