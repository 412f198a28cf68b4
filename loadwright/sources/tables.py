"""Table readers.

Tables live as Parquet files named ``<name>.parquet`` in one folder, or in a
database reachable over JDBC. Readers only declare the scan; Spark prunes
columns and pushes filters into it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Split:
    """Parallel range read on a numeric column.

    Spark issues ``ranges`` queries whose strides cover ``lower``..``upper``;
    the first and last ranges are open-ended and the first also takes NULLs,
    so every row is read whatever the bounds.
    """

    column: str
    lower: int
    upper: int
    ranges: int


@dataclass(frozen=True)
class JdbcSource:
    """A table in a database reached over JDBC."""

    url: str
    table: str
    properties: dict | None = None


def read_source(
    spark: SparkSession,
    source: str | JdbcSource | DataFrame,
    columns: list[str] | None = None,
    split: Split | None = None,
) -> DataFrame:
    """Read the named columns of a source table, whole and unfiltered.

    ``source`` is a JDBC table, a path to Parquet files, or a DataFrame. With a
    ``split`` a JDBC source is read as parallel range queries; a file source is
    already read in parallel file splits, so the split only matters for JDBC.
    Values and types are returned as stored.
    """
    if isinstance(source, JdbcSource):
        props = dict(source.properties or {})
        if split is not None:
            df = spark.read.jdbc(
                source.url,
                source.table,
                column=split.column,
                lowerBound=split.lower,
                upperBound=split.upper,
                numPartitions=split.ranges,
                properties=props,
            )
        else:
            df = spark.read.jdbc(source.url, source.table, properties=props)
    elif isinstance(source, DataFrame):
        df = source
    else:
        df = spark.read.parquet(source)
    if columns is not None:
        df = df.select(*columns)
    return df
