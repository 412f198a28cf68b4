"""Every ready-to-run job by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loadwright.plans import analytics, approx, catalog, ingest, loads, monitoring

Job = Callable[[SparkSession, str], DataFrame]
