"""Why runs fail and where their time goes: root errors and steps, read from the message log.

One operation can own a large share of the log. Messages are range-partitioned
by operation, step and time, so its events spread over many tasks in order, and
what a task needs of its neighbour is the neighbour's first event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadwright.functions import message_signature, name_key
from loadwright.functions.status import FAILED
from loadwright.operators.messages import FAILURE_EVENTS
from loadwright.operators.ordered import PID, join_pieces, preceding_rows, rank_in_group, tag_pieces
from loadwright.operators.run_analytics import package_names
from loadwright.operators.runs import PACKAGE_COLUMNS, PACKAGE_KEY, with_package_key

STEP_STARTS, STEP_ENDS = "onpreexecute", "onpostexecute"


def step_passes(messages: DataFrame) -> DataFrame:
    """Every start of a step: ``operation_id, step, micros``, the time until its end, or NULL if none follows directly.

    The start and end events of one run and step are put in order by time, then
    id; copies of a message count once. A start followed by another start, or by
    nothing, is unfinished, and an end that follows no start is ignored.
    """
    event = name_key("event_name")
    keys = ["operation_id", "step"]
    events = messages.where(event.isin(STEP_STARTS, STEP_ENDS)).select(
        "operation_id", F.col("message_source_name").alias("step"),
        F.struct("message_time", "event_message_id").alias("at"), (event == STEP_STARTS).alias("starts"),
    )
    tagged = tag_pieces(events, keys, "at")
    in_piece = Window.partitionBy(*keys, PID).orderBy("at")
    once = tagged.withColumn("copy", F.lag("at").over(in_piece)).where(~F.col("at").eqNullSafe(F.col("copy")))
    follower = F.struct("at", "starts")
    # Copies are side by side in one piece, so a piece's first event is never a copy from the piece before.
    firsts = tagged.groupBy(*keys, PID).agg(F.min(follower).alias("first"))
    firsts = firsts.select(*keys, PID, F.lead("first").over(Window.partitionBy(*keys).orderBy(PID)).alias("later"))
    nexts = join_pieces(once.withColumn("next", F.lead(follower).over(in_piece)), firsts, keys)
    ended = F.coalesce("next", "later")
    micros = F.timestamp_diff("MICROSECOND", F.col("at.message_time"), ended["at"]["message_time"])
    return nexts.where("starts").select(*keys, F.when(~ended["starts"], micros).alias("micros"))


def step_profile(runs: DataFrame, messages: DataFrame) -> DataFrame:
    """Per package and step: passes, unfinished passes, time of the finished ones and its share of the package's time.

    Steps compare exactly and NULL is a step of its own. Only messages of
    operations in the run log count.
    """
    per_run = step_passes(messages).groupBy("operation_id", "step").agg(
        F.count(F.lit(1)).alias("passes"), F.count("micros").alias("finished"), F.sum("micros").alias("total"), F.max("micros").alias("longest"),
    )
    keyed = with_package_key(runs).select(F.col("execution_id").alias("operation_id"), *PACKAGE_KEY)
    steps = per_run.join(keyed, "operation_id").groupBy(*PACKAGE_KEY, "step").agg(
        *[F.sum(c).alias(c) for c in ("passes", "finished", "total")], F.max("longest").alias("longest"),
    )
    package_total = steps.groupBy(*PACKAGE_KEY).agg(F.sum("total").alias("package_total"))
    return steps.join(package_total, PACKAGE_KEY).join(package_names(runs), PACKAGE_KEY).select(
        *[F.col(f"names.{c}").alias(c) for c in PACKAGE_COLUMNS], "step", "passes", (F.col("passes") - F.col("finished")).alias("unfinished"),
        (F.col("total") / 1e6).alias("total_s"), (F.col("total") / F.col("finished") / 1e6).alias("mean_s"), (F.col("longest") / 1e6).alias("max_s"),
        F.when(F.col("package_total") != 0, F.col("total") / F.col("package_total")).alias("share"),
    )


def root_errors(messages: DataFrame) -> DataFrame:
    """The first error message of every operation, by time, then id: ``operation_id, failed_step, failed_at, message, signature``."""
    first = F.min(F.struct("message_time", "event_message_id", "message_source_name", "message")).alias("first")
    errors = messages.where(name_key("event_name").isin(*FAILURE_EVENTS) & F.col("message").isNotNull())
    return errors.groupBy("operation_id").agg(first).select(
        "operation_id", F.col("first.message_source_name").alias("failed_step"), F.col("first.message_time").alias("failed_at"),
        "first.message", message_signature("first.message").alias("signature"),
    )


def failure_triage(runs: DataFrame, messages: DataFrame) -> DataFrame:
    """Every failed run with the error that started the failure, and where else that error has hit.

    Errors are the same if their signatures are (see :func:`message_signature`).
    ``earlier_failures`` counts the package's earlier failed runs, by id, with
    the same root error, ``previous_exec_id`` is the last of them, and
    ``packages`` counts the packages that ever failed with it. Runs that logged
    no error have NULLs and zeros.
    """
    failed = with_package_key(runs.where(F.col("status") == FAILED)).select("execution_id", "package_name", *PACKAGE_KEY)
    first = root_errors(messages.join(failed.select(F.col("execution_id").alias("operation_id")), "operation_id", "left_semi"))
    found = failed.join(first, F.col("execution_id") == F.col("operation_id"), "left").drop("operation_id")
    group = [*PACKAGE_KEY, "signature"]
    # Ranked within range pieces, so a package that keeps failing with one error stays spread over many tasks.
    ranked = rank_in_group(found, group, "execution_id")
    known = ranked.where(F.col("signature").isNotNull())
    previous = preceding_rows(known, group, "_rank", 1, ["execution_id"]).select(
        *group, F.col("_self").alias("_rank"), F.col("_prev_execution_id").alias("previous_exec_id"),
    )
    packages = known.select(*group).distinct().groupBy("signature").agg(F.count(F.lit(1)).alias("packages"))
    has_error = F.col("signature").isNotNull()
    return ranked.join(previous, [*group, "_rank"], "left").join(packages, "signature", "left").select(
        "execution_id", "package_name", "failed_step", "failed_at", "message", "signature",
        F.when(has_error, F.col("_rank")).otherwise(0).cast("long").alias("earlier_failures"), "previous_exec_id",
        F.coalesce("packages", F.lit(0)).cast("long").alias("packages"),
    )
