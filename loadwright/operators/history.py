"""Every version of a table's rows, with the time from which and until which each was current.

A load changes only what is open: versions of keys that changed or went are
closed, and new ones are opened. Closed versions are never touched again, so
the history table is a view over the current open rows and, for each load that
closed any, the rows it closed. A load reads and writes as much as the table
holds today, however long its history has become.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from loadwright.functions import truncate_fraction, ts_literal
from loadwright.operators.clean import business_columns
from loadwright.operators.contracts import TableSpec, any_null
from loadwright.operators.loads import PATH_PROPERTY, QUARANTINE, STAGE, Warehouse, load_version, quarantine_load

HISTORY = "History"
OPEN, CLOSED = "open=true", "open=false"


def _write(wh: Warehouse, versions: DataFrame, spec: TableSpec, version: str, closed_before: list[str]) -> DataFrame:
    """Publish ``versions`` and the parts of earlier loads as the history table, in one catalog update."""
    path, seen = wh.new_path(HISTORY, spec.stage_name, version), Observation(f"history-{uuid.uuid4().hex}")
    is_open = F.col("valid_to").isNull()
    (
        versions.withColumn("open", is_open).observe(seen, F.count_if(is_open).alias("open"), F.count_if(~is_open).alias("closed"))
        .write.partitionBy("open").parquet(path)
    )
    parts = [f"{path}/{part}" for part, rows in ((OPEN, seen.get["open"]), (CLOSED, seen.get["closed"])) if rows] + closed_before
    if parts:
        wh.publish(HISTORY, spec.stage_name, parts, version, seen.get["open"] + seen.get["closed"])
    else:
        wh.publish_empty(HISTORY, spec.stage_name, versions.schema, version)
    return wh.read(HISTORY, spec.stage_name)


def start_history(rows: DataFrame, valid_from: Column, spec: TableSpec, wh: Warehouse) -> DataFrame:
    """Begin a table's history with its present rows, one open version for each. Keys must be unique."""
    first = rows.select(*[F.col(c.name).cast(c.spark_type()).alias(c.name) for c in spec.columns], valid_from.alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to"))
    return _write(wh, first, spec, "start", [])


def merge_versions(current: DataFrame, rows: DataFrame, held: DataFrame, spec: TableSpec, load_time: dt.datetime) -> DataFrame:
    """What becomes of the open versions ``current`` when ``rows`` are the table's new rows.

    Keys of ``held`` stay as they are. ``current`` and ``rows`` have one row a
    key, so the join has no busy key. The result holds unchanged, closed and new
    versions.
    """
    key, names = spec.key, spec.column_names
    now = truncate_fraction(ts_literal(load_time), 3)
    never = F.lit(None).cast("timestamp_ntz")
    old = current.select(*[F.col(k).alias(f"_old_{i}") for i, k in enumerate(key)], F.struct(*names, "valid_from", "valid_to").alias("old"))
    new = rows.select(*[F.col(k).alias(f"_new_{i}") for i, k in enumerate(key)], F.struct(*names, now.alias("valid_from"), never.alias("valid_to")).alias("new"))
    kept = held.select(*[F.col(k).alias(f"_held_{i}") for i, k in enumerate(key)], F.lit(True).alias("held"))
    places = range(len(key))
    both = old.join(kept, [F.col(f"_old_{i}") == F.col(f"_held_{i}") for i in places], "left").join(new, [F.col(f"_old_{i}") == F.col(f"_new_{i}") for i in places], "full")
    same = F.lit(True)
    for name in names:
        same = same & F.col("old")[name].eqNullSafe(F.col("new")[name])
    present, arrives = F.col("old").isNotNull(), F.col("new").isNotNull()
    stays = present & (F.coalesce("held", F.lit(False)) | (arrives & same))
    versions = F.array(
        F.when(present, F.when(stays, F.col("old")).otherwise(F.col("old").withField("valid_to", now))),
        F.when(arrives & ~stays, F.col("new")),
    )
    return both.select(F.explode(F.array_compact(versions)).alias("version")).select("version.*")


def history_load(source: DataFrame, spec: TableSpec, wh: Warehouse, load_time: dt.datetime) -> DataFrame:
    """Load ``source`` into the table's history and return the whole history.

    Source rows go through :func:`quarantine_load`: bad ones are set aside with
    a reason, and the history of a key they hold stays as it is. Of the others, a
    new key opens a version at ``load_time``, a missing key closes its version,
    and a row that differs in any column does both; exact repeats count once. The
    history columns are ``valid_from`` and ``valid_to``, NULL while open.

    ``load_time`` must be later than that of every earlier load. Loading the same
    source again changes nothing, and a rerun with the same ``load_time`` after a
    stop goes on where it stopped.
    """
    if not spec.key:
        raise ValueError(f"{spec.qualified_name} has no primary key to follow its rows by")
    name, version = spec.stage_name, load_version(load_time)
    if wh.current_version(HISTORY, name) == version:
        return wh.read(HISTORY, name)
    bad = quarantine_load(source, spec, wh, load_time)
    types = {c.name: c.spark_type() for c in spec.columns}
    held = bad.where(~any_null(spec.key)).select(*[F.col(k).try_cast(types[k]).alias(k) for k in spec.key]).distinct()
    good = business_columns(wh.read(STAGE, name))
    if not wh.exists(HISTORY, name):
        start_history(good.limit(0), F.lit(None).cast("timestamp_ntz"), spec, wh)
    parts = [p for p in wh.properties(HISTORY, name).get(PATH_PROPERTY, "").split("\n") if p]
    current = [p for p in parts if p.endswith(OPEN)]
    rows = wh.spark.read.parquet(*current) if current else wh.read(HISTORY, name).limit(0)
    return _write(wh, merge_versions(rows, good, held, spec, load_time), spec, version, [p for p in parts if p.endswith(CLOSED)])
