"""Replicate catalog tables: stage each source, then publish it to its target."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from loadwright.operators.contracts import TableSpec, table_specs
from loadwright.operators.loads import (
    STAGE,
    LoadResult,
    Warehouse,
    publish_load,
    results_frame,
    stage_load,
)
from loadwright.sources.catalog import Catalog

log = logging.getLogger(__name__)

TableRef = tuple[str, str, str, str]


def _matches(wanted: str | None, value: str) -> bool:
    return wanted is None or wanted.rstrip(" ").lower() == value.rstrip(" ").lower()


def replicate_tables(
    catalog: Catalog,
    sources: Mapping[TableRef, DataFrame],
    wh: Warehouse,
    *,
    load_time: dt.datetime,
    server: str | None = None,
    database: str | None = None,
    schema: str | None = None,
    table: str | None = None,
    force_nullable: bool = True,
    parallel_tables: int = 4,
    overrides: dict[str, T.DataType] | None = None,
) -> DataFrame:
    """Stage and publish every selected catalog table that has a source.

    ``sources`` maps ``(server, database, schema, table)`` to the source rows;
    the filters select among them (``None`` matches all, names compare
    ignoring case and trailing spaces). For each table the spec comes from the
    catalog; stage and target are created if absent and reused otherwise. The
    stage is loaded, and only if it loaded is it published to the target, which
    then carries the stage's audit values. Each layer is replaced all or
    nothing. Rerunning with the same ``load_time`` after a stop resumes: a
    layer already holding this load's version is not loaded again.

    Two selected tables whose names map to one stage table (``a_b.c`` and
    ``a.b_c``) are refused before anything is loaded. The specs of all
    selected tables are read in one job, and up to ``parallel_tables`` tables
    load at once: their Spark jobs run side by side on the same session.

    A table that can't be loaded, for instance because the type of one of its
    columns is gone from the catalog, is reported as failed while the others
    load; the reason of each failure is logged. ``overrides`` names Spark types
    for declared types, with the empty name for missing ones.

    Returns one row per table and layer: ``table_name, layer, status, row_count``.
    """
    results: list[LoadResult] = []
    spark = wh.spark
    selected = [ref for ref in sorted(sources) if all(_matches(w, v) for w, v in zip((server, database, schema, table), ref))]
    stage_names: dict[str, TableRef] = {}
    for ref in selected:
        stage = f"{ref[2]}_{ref[3]}".rstrip(" ").lower()
        if stage in stage_names:
            raise ValueError(f"{stage_names[stage]} and {ref} share the stage table Stage.{ref[2]}_{ref[3]}")
        stage_names[stage] = ref
    specs = table_specs(catalog, selected)

    def load(ref: TableRef) -> list[LoadResult]:
        spec: TableSpec = specs[ref]
        staged = stage_load(sources[ref], spec, wh, load_time, force_nullable, raise_on_failure=False, overrides=overrides)
        wh.ensure_table(spec.schema, spec.name, wh.read(STAGE, spec.stage_name).schema)
        if staged.status != "loaded":
            return [staged, LoadResult(spec.qualified_name, "target", "skipped", wh.row_count(spec.schema, spec.name))]
        version = wh.current_version(STAGE, spec.stage_name)
        published = publish_load(
            wh.read(STAGE, spec.stage_name), wh, spec.schema, spec.name, spec.key, version=version, raise_on_failure=False,
        )
        return [staged, published]

    def attempt(ref: TableRef) -> list[LoadResult]:
        spec = specs[ref]
        try:
            return load(ref)
        except Exception as exc:
            stage = LoadResult(f"{STAGE}.{spec.stage_name}", "stage", "failed", wh.row_count(STAGE, spec.stage_name), error=f"{type(exc).__name__}: {exc}")
            return [stage, LoadResult(spec.qualified_name, "target", "skipped", wh.row_count(spec.schema, spec.name))]

    with ThreadPoolExecutor(max_workers=max(1, parallel_tables)) as pool:
        for pair in pool.map(attempt, selected):
            results.extend(pair)
    for result in results:
        if result.error:
            log.error("%s (%s) %s: %s", result.table_name, result.layer, result.status, result.error)
    return results_frame(spark, results)
