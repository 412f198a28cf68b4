"""Ingest and streaming jobs over the run-log and message-log files in a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadwright.operators import ingest
from loadwright.plans.loads import new_warehouse
from loadwright.session import fresh_folder
from loadwright.streaming import messages as stream_messages
from loadwright.streaming import status as stream_status

INGEST_EVENT_MESSAGES_SQL = """
SELECT DISTINCT ON (event_message_id) * FROM event_messages
WHERE event_message_id IS NOT NULL AND operation_id IS NOT NULL AND message_time IS NOT NULL
"""

INGEST_EXECUTIONS_SQL = """
SELECT *, coalesce(status BETWEEN 1 AND 9, false) AS valid_status,
       coalesce((start_time IS NULL AND end_time IS NULL) OR end_time IS NULL OR end_time >= start_time, false) AS valid_times
FROM executions WHERE execution_id IS NOT NULL
"""

STREAM_ERROR_COUNTS_SQL = """
SELECT date_trunc('hour', message_time) AS window_start, event_name, count(*) AS messages
FROM (SELECT DISTINCT ON (event_message_id) * FROM event_messages WHERE message_type IN (120, 110))
GROUP BY 1, 2
"""

STREAM_ERROR_ALERTS_SQL = """
SELECT m.event_message_id, e.execution_id, e.package_name, m.message_time, m.message
FROM (SELECT DISTINCT ON (event_message_id) * FROM event_messages
      WHERE lower(rtrim(event_name, ' ')) = 'onerror') m
JOIN executions e ON e.execution_id = m.operation_id AND e.status = 4
"""


def _arrivals(tables: str, name: str) -> str:
    """A pattern for the log ``name``, one Parquet file or a folder of them; Spark streams a single file only by a pattern."""
    return f"{tables.rstrip('/')}/{{{name}}}.parquet"


def ingest_event_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest the message-log file into a new message table."""
    return ingest.ingest_event_messages(spark, [f"{tables.rstrip('/')}/event_messages.parquet"], new_warehouse(spark))


def ingest_executions(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert the run-log export into a new run table."""
    return ingest.ingest_executions(spark, [f"{tables.rstrip('/')}/executions.parquet"], new_warehouse(spark))


def stream_error_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly error and warning counts, maintained by a stream over the message-log file."""
    return stream_messages.stream_error_counts(spark, _arrivals(tables, "event_messages"), new_warehouse(spark), fresh_folder(spark, "checkpoint"))


def stream_error_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Alerts for error messages of failed runs, from streams over both log files."""
    return stream_messages.stream_error_alerts(
        spark, _arrivals(tables, "executions"), _arrivals(tables, "event_messages"), fresh_folder(spark, "alerts"), fresh_folder(spark, "checkpoint"),
    )


def stream_run_status(spark: SparkSession, tables: str) -> DataFrame:
    """The master package status report, maintained by a stream over the run-log file."""
    return stream_status.stream_run_status(spark, _arrivals(tables, "executions"), new_warehouse(spark), fresh_folder(spark, "checkpoint"))
