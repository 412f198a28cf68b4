"""The clock a report uses for "now"."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def log_clock(runs: DataFrame) -> dt.datetime:
    """The latest start or end time in the run log: "now" for reports over a log extract.

    One aggregate over two columns; only the single timestamp reaches the driver.
    """
    row = runs.agg(F.greatest(F.max("start_time"), F.max("end_time")).alias("t")).first()
    return row["t"] if row and row["t"] is not None else dt.datetime(1900, 1, 1)
