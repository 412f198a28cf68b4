"""Column-level cleaning: audit columns, trimming and padding reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadwright.functions import drop_final_comma, named, trim_whitespace, truncate_fraction, ts_literal
from loadwright.operators.catalog import AUDIT_COLUMNS

LOAD_DATE, LOAD_KEY = AUDIT_COLUMNS


def business_columns(df: DataFrame) -> DataFrame:
    """Every column except the two audit columns (matched ignoring case), in table order."""
    audit = {a.lower() for a in AUDIT_COLUMNS}
    return df.select(*[named(c) for c in df.columns if c.lower() not in audit])


def audit_values(load_time: dt.datetime) -> dict[str, Column]:
    """The two audit columns' values for a load at ``load_time``, by column name."""
    return {
        LOAD_DATE: truncate_fraction(ts_literal(load_time), 3),
        LOAD_KEY: F.lit(int(load_time.strftime("%Y%m%d"))).cast("long"),
    }


def stamp_audit(df: DataFrame, load_time: dt.datetime) -> DataFrame:
    """Append ``CreateETLDate`` (load time cut to the millisecond) and ``CreateETLKey`` (yyyyMMdd).

    Existing audit columns are dropped first. Every row gets the same two
    values, and two loads on one day share the key: it is a day, not a run id.
    """
    return business_columns(df).withColumns(audit_values(load_time))


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def trim_columns(df: DataFrame, columns: list[str] | None = None, drop_trailing_comma: bool = False) -> DataFrame:
    """Strip tab, LF, CR and space from both ends of string columns (all by default).

    With ``drop_trailing_comma`` exactly one final comma is then removed and
    the value is not trimmed again. NULL stays NULL.
    """
    chosen = set(columns if columns is not None else string_columns(df))
    out = []
    for c in df.columns:
        if c in chosen:
            v = trim_whitespace(F.col(c))
            if drop_trailing_comma:
                v = drop_final_comma(v)
            out.append(v.alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def padded_value_report(df: DataFrame) -> DataFrame:
    """Per string column: non-NULL values, values trimming would change, blank values, longest value.

    One aggregation pass computes every column's counts.
    """
    cols = string_columns(df)
    aggs = []
    for i, c in enumerate(cols):
        v, t = F.col(c), trim_whitespace(F.col(c))
        aggs += [
            F.count(v).alias(f"_n{i}"),
            F.count_if(t != v).alias(f"_p{i}"),
            F.count_if(t == "").alias(f"_b{i}"),
            F.max(F.length(v)).alias(f"_m{i}"),
        ]
    stats = df.agg(*aggs)
    return stats.select(F.explode(F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_n{i}").alias("non_null"),
            F.col(f"_p{i}").alias("padded"),
            F.col(f"_b{i}").alias("blank"),
            F.col(f"_m{i}").alias("max_length"),
        )
        for i, c in enumerate(cols)
    ])).alias("r")).select("r.*")
