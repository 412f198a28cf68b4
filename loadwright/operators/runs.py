"""Package run monitoring: latest status, last success and this week's errors.

A package is identified by folder, project and package name compared ignoring
case and trailing spaces. "Latest" always means the highest ``execution_id``,
never the latest time, and only status 7 counts as a success.

Every report here is one scan of the run log, a filter on names, and one
aggregation keyed by package: partial aggregation runs before the shuffle, so
only one row per package and partition crosses the network however skewed the
packages are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.functions import like, minute_boundaries, name_key, status_label, ts_literal, week_start
from loadwright.functions.status import FAILED, SUCCEEDED

PACKAGE_COLUMNS = ["folder_name", "project_name", "package_name"]
PACKAGE_KEY = ["_folder_key", "_project_key", "_package_key"]
NO_SUCCESS_TIME = "1900-01-01 00:00:00"


def with_package_key(runs: DataFrame) -> DataFrame:
    """Add the normalized package key columns ``_folder_key``, ``_project_key``, ``_package_key``."""
    return runs.withColumns({k: name_key(c) for k, c in zip(PACKAGE_KEY, PACKAGE_COLUMNS)})


def latest_spelling() -> Column:
    """Aggregate giving the package names as the highest-id run spells them."""
    return F.max(F.struct("execution_id", *PACKAGE_COLUMNS))


def filter_runs(
    runs: DataFrame,
    project: str = "%",
    package: str = "%",
    execution_id: int | None = None,
) -> DataFrame:
    """Runs whose project and package names match LIKE patterns.

    Patterns match ignoring case and trailing spaces; a NULL name never
    matches. ``execution_id`` keeps only that run; ``None`` adds no filter.
    """
    cond = like("project_name", project) & like("package_name", package)
    if execution_id is not None:
        cond = cond & (F.col("execution_id") == F.lit(execution_id))
    return runs.where(cond)


def decode_status(runs: DataFrame) -> DataFrame:
    """``execution_id, status, status_desc`` for every run."""
    return runs.select("execution_id", "status", status_label("status").alias("status_desc"))


def run_durations(runs: DataFrame) -> DataFrame:
    """``execution_id, start_time, end_time, elapsed_time_min`` for every run.

    Elapsed minutes count minute boundaries crossed, never rounding seconds.
    """
    return runs.select(
        "execution_id",
        "start_time",
        "end_time",
        minute_boundaries("start_time", "end_time").alias("elapsed_time_min"),
    )


def in_current_week(runs: DataFrame, as_of: dt.datetime, column: str = "end_time") -> DataFrame:
    """Runs whose ``column`` is on or after 00:00 of the Sunday on or before ``as_of``.

    Future times count as this week; NULL never does.
    """
    start = ts_literal(week_start(as_of))
    return runs.where(F.col(column) >= start).select(
        "execution_id", F.col(column), start.alias("week_start")
    )


def _package_runs(runs: DataFrame) -> DataFrame:
    """One row per package: its latest run and its last successful run as structs."""
    latest_cols = ["execution_id", *PACKAGE_COLUMNS, "status", "start_time", "end_time"]
    return (
        with_package_key(runs)
        .groupBy(*PACKAGE_KEY)
        .agg(
            F.max(F.struct(*latest_cols)).alias("latest"),
            F.max(
                F.when(
                    F.col("status") == SUCCEEDED,
                    F.struct("execution_id", "start_time", "end_time"),
                )
            ).alias("success"),
        )
    )


def latest_run_ids(runs: DataFrame, package: str = "%") -> DataFrame:
    """Per package: the highest execution id and the highest with status 7 (else 0).

    The package pattern applies to each run before grouping.
    """
    kept = runs.where(like("package_name", package))
    return (
        with_package_key(kept)
        .groupBy(*PACKAGE_KEY)
        .agg(
            latest_spelling().alias("latest"),
            F.max(F.when(F.col("status") == SUCCEEDED, F.col("execution_id")).otherwise(F.lit(0))).alias("ls_exec_id"),
        )
        .select(
            "latest.folder_name",
            "latest.project_name",
            "latest.package_name",
            F.col("latest.execution_id").alias("max_exec_id"),
            F.col("ls_exec_id").cast("long"),
        )
    )


def _last_success_columns(status: Column) -> list[Column]:
    """``ls_*`` columns: NULL when the latest run succeeded, sentinels when none ever did."""
    no_time = ts_literal(NO_SUCCESS_TIME)
    ok = status == SUCCEEDED
    return [
        F.when(ok, F.lit(None)).otherwise(F.coalesce(F.col("success.execution_id"), F.lit(0))).cast("long").alias("ls_exec_id"),
        F.when(ok, F.lit(None)).otherwise(F.coalesce(F.col("success.start_time"), no_time)).cast("timestamp_ntz").alias("ls_start_time"),
        F.when(ok, F.lit(None)).otherwise(F.coalesce(F.col("success.end_time"), no_time)).cast("timestamp_ntz").alias("ls_end_time"),
    ]


def attach_runs(runs: DataFrame) -> DataFrame:
    """Per package: the latest run's details with its last success's id and times."""
    return _package_runs(runs).select(
        F.col("latest.execution_id").alias("exec_id"),
        "latest.folder_name",
        "latest.project_name",
        "latest.package_name",
        "latest.status",
        "latest.start_time",
        "latest.end_time",
        *_last_success_columns(F.col("latest.status")),
    )


def package_latest(runs: DataFrame, package: str = "Masterpackage%") -> DataFrame:
    """Aggregation step of :func:`run_status_report`: per package, latest run and last success.

    Also usable as a streaming aggregation, whose result grows only with the
    number of packages.
    """
    return _package_runs(runs.where(like("package_name", package)))


def report_from_latest(
    latest: DataFrame,
    project: str = "%",
    package: str = "Masterpackage%",
    execution_id: int | None = None,
) -> DataFrame:
    """Projection step of :func:`run_status_report` over :func:`package_latest` rows."""
    cond = like("latest.project_name", project) & like("latest.package_name", package)
    if execution_id is not None:
        cond = cond & (F.col("latest.execution_id") == F.lit(execution_id))
    return (
        latest.where(cond)
        .select(
            F.col("latest.execution_id").alias("exec_id"),
            "latest.project_name",
            "latest.package_name",
            "latest.status",
            status_label("latest.status").alias("status_desc"),
            "latest.start_time",
            "latest.end_time",
            minute_boundaries("latest.start_time", "latest.end_time").alias("elapsed_time_min"),
            *_last_success_columns(F.col("latest.status")),
        )
        .orderBy(F.desc("exec_id"))
    )


def run_status_report(
    runs: DataFrame,
    project: str = "%",
    package: str = "Masterpackage%",
    execution_id: int | None = None,
) -> DataFrame:
    """Latest run of each package with its last success, sorted by ``exec_id`` descending.

    The package pattern filters runs before the aggregate. The project pattern
    and ``execution_id`` filter the chosen latest run afterwards, so asking for
    an older run id returns nothing.
    """
    return report_from_latest(package_latest(runs, package), project, package, execution_id)


def _ended_this_week(report: DataFrame, as_of: dt.datetime) -> Column:
    return F.col("end_time") >= ts_literal(week_start(as_of))


def recent_failure_gate(report: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row: how many report rows failed (status 4) this week, and whether that opens the gate."""
    failed = F.count_if((F.col("status") == FAILED) & _ended_this_week(report, as_of))
    return report.agg(failed.alias("failed_this_week")).select(
        (F.col("failed_this_week") > 0).alias("gate_open"), "failed_this_week"
    )


def recent_error_report(
    report: DataFrame, messages: DataFrame, as_of: dt.datetime, unique: bool = False
) -> DataFrame:
    """``OnError`` messages of every report run that ended this week.

    Produced only when some report run failed this week; otherwise empty. Each
    ``event_message_id`` appears once (``unique=True`` skips dropping copies
    when the log already holds one row per id). Sorted by ``exec_id``
    descending, then ``event_message_id``.

    The gate is an uncorrelated ``EXISTS`` over the report's failed rows,
    evaluated once as a scalar subquery. The report holds one row per
    package, so the join against the message log
    is planned by adaptive execution: broadcast when the report is small at
    run time, otherwise a sort-merge join whose skewed partitions (one busy
    run can own a large share of messages) are split.
    """
    ended = report.where(_ended_this_week(report, as_of)).select("exec_id", "package_name", "status")
    failed_this_week = ended.where(F.col("status") == FAILED)
    errors = messages.where(name_key("event_name") == "onerror").select(
        "event_message_id", "operation_id", "message_time", "message"
    )
    joined = errors.join(ended, errors.operation_id == ended.exec_id, "inner")
    rows = joined.where(failed_this_week.exists()).select(
        "exec_id", "package_name", "event_message_id", "message_time", "message"
    )
    if not unique:
        rows = rows.dropDuplicates(["event_message_id"])
    return rows.orderBy(F.desc("exec_id"), F.asc("event_message_id"))
