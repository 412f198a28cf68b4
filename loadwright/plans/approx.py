"""Approximate summary jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadwright.operators import approx
from loadwright.sources import read_table


def approx_distinct_packages(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated packages and accounts per folder."""
    return approx.approx_distinct_packages(read_table(spark, tables, "executions"))


def approx_duration_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate succeeded-run duration percentiles per folder."""
    return approx.approx_duration_quantiles(read_table(spark, tables, "executions"))


def approx_top_error_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Error signatures above 1.5% of all error messages."""
    return approx.approx_top_error_messages(read_table(spark, tables, "event_messages"))


def sample_source_preview(spark: SparkSession, tables: str) -> DataFrame:
    """A 1% Bernoulli sample of the raw ledger extract."""
    return approx.sample_source_preview(read_table(spark, tables, "journal_lines"))


def message_volume_sketch(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly message counts and estimated distinct operations."""
    return approx.message_volume_sketch(read_table(spark, tables, "event_messages"))
