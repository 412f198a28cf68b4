"""Run monitoring jobs over the ``executions`` and ``event_messages`` tables.

Reports that depend on "this week" or "now" use the latest time in the run
log as their clock, so a report over a log extract describes the end of that
extract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadwright.operators import runs as ops
from loadwright.plans.clock import log_clock
from loadwright.sources import read_table

# The package filter the status report ships with.
DEFAULT_PACKAGE_PATTERN = "Masterpackage%"

# DuckDB statement giving the same rows as run_status_report with its default
# parameters, written with window functions instead of an aggregate.
RUN_STATUS_REPORT_SQL = """
WITH kept AS (
    SELECT *,
           lower(rtrim(folder_name, ' ')) AS fk,
           lower(rtrim(project_name, ' ')) AS pk,
           lower(rtrim(package_name, ' ')) AS nk
    FROM executions
    WHERE lower(rtrim(package_name, ' ')) LIKE 'masterpackage%'
), ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY fk, pk, nk ORDER BY execution_id DESC) AS rn,
           max(CASE WHEN status = 7 THEN execution_id END) OVER (PARTITION BY fk, pk, nk) AS ls_id
    FROM kept
)
SELECT r.execution_id AS exec_id, r.project_name, r.package_name, r.status,
       CASE r.status WHEN 1 THEN 'Created' WHEN 2 THEN 'Running' WHEN 3 THEN 'Cancelled'
            WHEN 4 THEN 'Failed' WHEN 5 THEN 'Pending' WHEN 6 THEN 'Ended Unexpectedly'
            WHEN 7 THEN 'Succeeded' WHEN 8 THEN 'Stopping' WHEN 9 THEN 'Completed' END AS status_desc,
       r.start_time, r.end_time,
       date_diff('minute', date_trunc('minute', r.start_time), date_trunc('minute', r.end_time)) AS elapsed_time_min,
       CASE WHEN r.status = 7 THEN NULL ELSE coalesce(s.execution_id, 0) END AS ls_exec_id,
       CASE WHEN r.status = 7 THEN NULL ELSE coalesce(s.start_time, TIMESTAMP '1900-01-01') END AS ls_start_time,
       CASE WHEN r.status = 7 THEN NULL ELSE coalesce(s.end_time, TIMESTAMP '1900-01-01') END AS ls_end_time
FROM ranked r LEFT JOIN executions s ON s.execution_id = r.ls_id
WHERE r.rn = 1 AND r.project_name IS NOT NULL
ORDER BY exec_id DESC
"""

# Sunday 00:00 on or before the latest time in the run log, in DuckDB.
_WEEK_START_SQL = """
(SELECT CAST(date_trunc('day', t) AS TIMESTAMP) - INTERVAL (dayofweek(t)) DAY
   FROM (SELECT greatest(max(start_time), max(end_time)) AS t FROM executions))
"""

RECENT_FAILURE_GATE_SQL = f"""
WITH report AS ({RUN_STATUS_REPORT_SQL.replace('ORDER BY exec_id DESC', '')})
SELECT count(*) > 0 AS gate_open, count(*) AS failed_this_week
FROM report WHERE status = 4 AND end_time >= {_WEEK_START_SQL}
"""

RECENT_ERROR_REPORT_SQL = f"""
WITH report AS ({RUN_STATUS_REPORT_SQL.replace('ORDER BY exec_id DESC', '')}),
ended AS (SELECT * FROM report WHERE end_time >= {_WEEK_START_SQL})
SELECT DISTINCT e.exec_id, e.package_name, m.event_message_id, m.message_time, m.message
FROM ended e JOIN event_messages m ON m.operation_id = e.exec_id
WHERE lower(rtrim(m.event_name, ' ')) = 'onerror'
  AND EXISTS (SELECT 1 FROM ended WHERE status = 4)
ORDER BY e.exec_id DESC, m.event_message_id
"""

FILTER_RUNS_SQL = """
SELECT * FROM executions WHERE project_name IS NOT NULL AND package_name IS NOT NULL
"""

LATEST_RUN_IDS_SQL = """
WITH k AS (
    SELECT *, lower(rtrim(folder_name, ' ')) AS fk, lower(rtrim(project_name, ' ')) AS pk,
           lower(rtrim(package_name, ' ')) AS nk
    FROM executions WHERE package_name IS NOT NULL
)
SELECT arg_max(folder_name, execution_id) AS folder_name,
       arg_max(project_name, execution_id) AS project_name,
       arg_max(package_name, execution_id) AS package_name,
       max(execution_id) AS max_exec_id,
       coalesce(max(CASE WHEN status = 7 THEN execution_id END), 0) AS ls_exec_id
FROM k GROUP BY fk, pk, nk
"""

ATTACH_RUNS_SQL = """
WITH k AS (
    SELECT *, lower(rtrim(folder_name, ' ')) AS fk, lower(rtrim(project_name, ' ')) AS pk,
           lower(rtrim(package_name, ' ')) AS nk
    FROM executions
), ids AS (
    SELECT max(execution_id) AS max_id, max(CASE WHEN status = 7 THEN execution_id END) AS ls_id
    FROM k GROUP BY fk, pk, nk
)
SELECT e.execution_id AS exec_id, e.folder_name, e.project_name, e.package_name, e.status,
       e.start_time, e.end_time,
       CASE WHEN e.status = 7 THEN NULL ELSE coalesce(s.execution_id, 0) END AS ls_exec_id,
       CASE WHEN e.status = 7 THEN NULL ELSE coalesce(s.start_time, TIMESTAMP '1900-01-01') END AS ls_start_time,
       CASE WHEN e.status = 7 THEN NULL ELSE coalesce(s.end_time, TIMESTAMP '1900-01-01') END AS ls_end_time
FROM ids JOIN executions e ON e.execution_id = ids.max_id
LEFT JOIN executions s ON s.execution_id = ids.ls_id
"""

IN_CURRENT_WEEK_SQL = f"""
SELECT execution_id, end_time, {_WEEK_START_SQL} AS week_start
FROM executions WHERE end_time >= {_WEEK_START_SQL}
"""

DECODE_STATUS_SQL = """
SELECT execution_id, status,
       CASE status WHEN 1 THEN 'Created' WHEN 2 THEN 'Running' WHEN 3 THEN 'Cancelled'
            WHEN 4 THEN 'Failed' WHEN 5 THEN 'Pending' WHEN 6 THEN 'Ended Unexpectedly'
            WHEN 7 THEN 'Succeeded' WHEN 8 THEN 'Stopping' WHEN 9 THEN 'Completed' END AS status_desc
FROM executions
"""

RUN_DURATIONS_SQL = """
SELECT execution_id, start_time, end_time,
       date_diff('minute', date_trunc('minute', start_time), date_trunc('minute', end_time)) AS elapsed_time_min
FROM executions
"""


def _runs(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "executions")


def run_status_report(spark: SparkSession, tables: str) -> DataFrame:
    """Latest run of each master package with its last success."""
    return ops.run_status_report(_runs(spark, tables), package=DEFAULT_PACKAGE_PATTERN)


def recent_failure_gate(spark: SparkSession, tables: str) -> DataFrame:
    """Whether a master package's latest run failed in the log's current week."""
    runs = _runs(spark, tables)
    report = ops.run_status_report(runs, package=DEFAULT_PACKAGE_PATTERN)
    return ops.recent_failure_gate(report, log_clock(runs))


def recent_error_report(spark: SparkSession, tables: str) -> DataFrame:
    """Error messages of this week's latest master package runs, if one of them failed."""
    runs = _runs(spark, tables)
    report = ops.run_status_report(runs, package=DEFAULT_PACKAGE_PATTERN)
    messages = read_table(spark, tables, "event_messages")
    return ops.recent_error_report(report, messages, log_clock(runs))


def filter_runs(spark: SparkSession, tables: str) -> DataFrame:
    """All runs with a project and package name (patterns default to ``%``)."""
    return ops.filter_runs(_runs(spark, tables))


def latest_run_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Highest and highest successful execution id of every package."""
    return ops.latest_run_ids(_runs(spark, tables))


def attach_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Latest run of every package with its last success."""
    return ops.attach_runs(_runs(spark, tables))


def in_current_week(spark: SparkSession, tables: str) -> DataFrame:
    """Runs that ended in the log's current week."""
    runs = _runs(spark, tables)
    return ops.in_current_week(runs, log_clock(runs))


def decode_status(spark: SparkSession, tables: str) -> DataFrame:
    """Every run's status code with its name."""
    return ops.decode_status(_runs(spark, tables))


def run_durations(spark: SparkSession, tables: str) -> DataFrame:
    """Every run's elapsed minutes."""
    return ops.run_durations(_runs(spark, tables))
