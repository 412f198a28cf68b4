"""Small tables on the way through a job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.session import cut_lineage, fresh_folder

BROADCAST_ROWS = 100_000


def broadcast_if_short(df: DataFrame, most_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` materialized, and marked for broadcast if it has at most ``most_rows`` rows; a longer one is joined by shuffle."""
    df = cut_lineage(df)
    return F.broadcast(df) if df.count() <= most_rows else df


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to the shared folder: smaller than a checkpoint, and as safe from lost executors."""
    folder = fresh_folder(df.sparkSession, "stored")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
