"""Staged full loads with all-or-nothing replacement.

Spark's file tables have no transactions: an overwrite that fails half way
leaves a table empty or partly written. So a table here is a catalog view
over one immutable Parquet *version*. A load writes a new version to a new
folder, checks what it wrote, and only then repoints the view with
``CREATE OR REPLACE VIEW``, a single catalog update. Until that moment readers
see the old version, and a failed or stopped load leaves it untouched.

Version ids derive from the load time, so rerunning a stopped load with the
same load time recognizes work already published and resumes instead of
loading twice. A load deletes no old version; :meth:`Warehouse.drop_superseded`
does, for those written through the same object.

Within one load the source is read once: conforming, stamping, range
partitioning on the key and writing are one job, and the row, type and NULL
counts are collected from that same job with ``observe``. Keys are then counted
from the written key columns alone, whose rows lie in key order, so most are
counted before they are shuffled. A key that many rows share is written and
counted by many tasks.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadwright.functions import named
from loadwright.operators.clean import audit_values, business_columns, stamp_audit
from loadwright.operators.contracts import (
    TableSpec,
    any_null,
    conform_types,
    conformed_columns,
    key_counts,
    key_violation_rows,
    row_digest,
)
from loadwright.session import remove_folder

VERSION_PROPERTY = "loadwright.version"
PATH_PROPERTY = "loadwright.path"
ROWS_PROPERTY = "loadwright.rows"
COUPLED_PROPERTY = "loadwright.coupled"
LAYER = "_layer"
STAGE = "Stage"
QUARANTINE = "Quarantine"

RESULT_SCHEMA = "table_name string, layer string, status string, row_count bigint"
CHECKED_SCHEMA = (
    "table_name string, status string, row_count bigint, type_violations bigint, "
    "null_violations bigint, key_violations bigint"
)


@dataclass
class LoadResult:
    table_name: str
    layer: str
    status: str
    row_count: int
    type_violations: int = 0
    null_violations: int = 0
    key_violations: int = 0
    error: str | None = field(default=None, repr=False)

    def row(self) -> tuple:
        return (self.table_name, self.layer, self.status, self.row_count)

    def checked_row(self) -> tuple:
        return (self.table_name, self.status, self.row_count, self.type_violations, self.null_violations, self.key_violations)


class LoadFailed(RuntimeError):
    """A load was rejected; the table kept its previous version."""

    def __init__(self, result: LoadResult):
        super().__init__(f"load of {result.table_name} failed: {result.error}")
        self.result = result


def load_version(load_time: dt.datetime) -> str:
    """Version id of a load: the load time to the microsecond."""
    return "t" + load_time.strftime("%Y%m%d%H%M%S%f")


def _sql_text(value: str) -> str:
    return value.replace("\\", "\\\\").replace("'", "\\'")


class Warehouse:
    """Namespaces of versioned tables under one shared root folder.

    ``database_prefix`` keeps several warehouses apart in one catalog.
    """

    def __init__(self, spark: SparkSession, root: str, database_prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = database_prefix
        self.written: list[tuple[str, str, str]] = []

    def database(self, namespace: str) -> str:
        return re.sub(r"[^0-9a-z_]", "_", f"{self.prefix}{namespace}".lower())

    def qualified(self, namespace: str, name: str) -> str:
        return f"`{self.database(namespace)}`.`{name.replace('`', '``')}`"

    def ensure_namespace(self, namespace: str) -> None:
        location = _sql_text(f"{self.root}/{namespace}")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database(namespace)}` LOCATION '{location}'")

    def exists(self, namespace: str, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(namespace, name))

    def properties(self, namespace: str, name: str) -> dict[str, str]:
        if not self.exists(namespace, name):
            return {}
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(namespace, name)}").collect()
        return {r["key"]: r["value"] for r in rows}

    def current_version(self, namespace: str, name: str) -> str | None:
        return self.properties(namespace, name).get(VERSION_PROPERTY)

    def row_count(self, namespace: str, name: str) -> int:
        props = self.properties(namespace, name)
        if not props:
            return 0
        if ROWS_PROPERTY in props:
            return int(props[ROWS_PROPERTY])
        return self.read(namespace, name).count()

    def read(self, namespace: str, name: str) -> DataFrame:
        return self.spark.table(self.qualified(namespace, name))

    def new_path(self, namespace: str, name: str, version: str) -> str:
        safe = re.sub(r"[^0-9A-Za-z_.-]", "_", name)
        path = f"{self.root}/{namespace}/{safe}/{version}-{uuid.uuid4().hex[:8]}"
        self.written.append((namespace, name, path))
        return path

    def new_shared_path(self, layer: str, version: str) -> str:
        """A new folder for one layer of many tables, each in a subfolder to be noted in ``written``."""
        return f"{self.root}/{layer}/{version}-{uuid.uuid4().hex[:8]}"

    def drop_superseded(self) -> None:
        """Delete the versions written through this object that no table shows any more.

        Call it when nothing reads them. Versions that other sessions wrote stay.
        """

        def superseded(entry: tuple[str, str, str]) -> bool:
            namespace, name, path = entry
            shown = self.properties(namespace, name).get(PATH_PROPERTY, "").split("\n")
            return not any(part == path or part.startswith(f"{path}/") for part in shown)

        with ThreadPoolExecutor(8) as pool:
            found = [entry for entry, old in zip(self.written, pool.map(superseded, self.written)) if old]
        for entry in found:
            remove_folder(self.spark, entry[2])
            self.written.remove(entry)

    def publish(
        self, namespace: str, name: str, path: str | list[str], version: str, rows: int, columns: list[tuple[str, str]] | None = None
    ) -> None:
        """Make the files at ``path`` the table's current version, in one catalog update; several paths are read one after the other.

        ``columns`` names the stored columns to show and what each is called in the table.
        """
        paths = [path] if isinstance(path, str) else path
        self.ensure_namespace(namespace)
        props = {VERSION_PROPERTY: version, PATH_PROPERTY: "\n".join(paths), ROWS_PROPERTY: str(rows)}
        text = ", ".join(f"'{k}'='{_sql_text(v)}'" for k, v in props.items())
        shown = ", ".join(f"`{a}` AS `{b.replace('`', '``')}`" for a, b in columns) if columns else "*"
        files = " UNION ALL ".join(f"SELECT {shown} FROM parquet.`{part.replace('`', '``')}`" for part in paths)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(namespace, name)} TBLPROPERTIES ({text}) AS {files}")

    def adopt(self, namespace: str, name: str, path: str, version: str = "adopted") -> None:
        """Register existing Parquet files as a table's current version, without copying."""
        rows = self.spark.read.parquet(path).count()
        self.publish(namespace, name, path, version, rows)

    def publish_empty(self, namespace: str, name: str, schema: T.StructType, version: str = "empty") -> None:
        """Make the table an empty version with ``schema``: a view over typed NULLs, no files."""
        self.ensure_namespace(namespace)
        columns = ", ".join(
            f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name.replace('`', '``')}`" for f in schema.fields
        )
        props = {VERSION_PROPERTY: version, ROWS_PROPERTY: "0"}
        text = ", ".join(f"'{k}'='{_sql_text(v)}'" for k, v in props.items())
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(namespace, name)} TBLPROPERTIES ({text}) "
            f"AS SELECT {columns} WHERE false"
        )

    def ensure_table(self, namespace: str, name: str, schema: T.StructType) -> bool:
        """Create an empty table with ``schema`` unless it exists; True when created."""
        self.ensure_namespace(namespace)
        if self.exists(namespace, name):
            return False
        self.publish_empty(namespace, name, schema)
        return True

    def couple(
        self, namespace: str, name: str, pointer: tuple[str, str], layer: str, columns: list[tuple[str, str]]
    ) -> None:
        """Define table ``name`` as the ``layer`` rows of the pointer table, columns renamed.

        Several tables coupled to one pointer change together when the pointer
        is republished: one catalog update. A table already coupled this way is
        left alone.
        """
        source = self.qualified(*pointer)
        signature = f"{source}|{layer}|" + ",".join(f"{a}>{b}" for a, b in columns)
        if self.properties(namespace, name).get(COUPLED_PROPERTY) == signature:
            return
        self.ensure_namespace(namespace)
        select = ", ".join(f"`{a}` AS `{b.replace('`', '``')}`" for a, b in columns)
        props = {VERSION_PROPERTY: "coupled", COUPLED_PROPERTY: signature}
        text = ", ".join(f"'{k}'='{_sql_text(v)}'" for k, v in props.items())
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(namespace, name)} TBLPROPERTIES ({text}) "
            f"AS SELECT {select} FROM {source} WHERE `{LAYER}` = '{layer}'"
        )


def _row_hash(df: DataFrame) -> Column:
    """A hash of every column that can be hashed: as last partitioning column it deals rows with equal keys out to many tasks."""
    return F.xxhash64(*[named(f.name) for f in df.schema.fields if "map<" not in f.dataType.simpleString()])


def _null_key_spread(df: DataFrame, key: list[str]) -> Column:
    """The row hash where a key part is NULL, else NULL: such rows violate the key whatever their number, so they needn't meet."""
    return F.when(any_null(key), _row_hash(df))


def _write_checked(
    wh: Warehouse,
    df: DataFrame,
    namespace: str,
    name: str,
    version: str,
    *,
    label: str,
    layer: str,
    key: list[str] | None = None,
    required: list[str] | None = None,
    violations: str | None = None,
    raise_on_failure: bool = True,
) -> LoadResult:
    """Write ``df`` as a new version, check it, and publish it only if every check passed."""
    key = key or []
    required = required or []
    obs = Observation(f"load-{uuid.uuid4().hex}")
    metrics = [F.count(F.lit(1)).alias("rows")]
    metrics.append((F.count_if(F.size(violations) > 0) if violations else F.lit(0).cast("long")).alias("type_violations"))
    metrics.append((F.count_if(any_null(required)) if required else F.lit(0).cast("long")).alias("null_violations"))
    out = df
    if key:
        order = [named(k) for k in key]
        out = out.withColumn("_spread", _row_hash(out)).repartitionByRange(*order, "_spread").sortWithinPartitions(*order)
    out = out.observe(obs, *metrics).drop(*([violations] if violations else []), *(["_spread"] if key else []))
    path = wh.new_path(namespace, name, version)
    result = LoadResult(label, layer, "failed", 0)
    try:
        out.write.mode("errorifexists").parquet(path)
        m = obs.get
        result.type_violations = int(m["type_violations"])
        result.null_violations = int(m["null_violations"])
        if key:
            result.key_violations = key_counts(wh.spark.read.parquet(path), key).agg(key_violation_rows(df, key)).first()[0]
        problems = [
            f"{n} {what}"
            for n, what in (
                (result.type_violations, "rows with values that do not fit"),
                (result.null_violations, "rows with NULL in a required column"),
                (result.key_violations, "rows with a NULL or repeated key"),
            )
            if n
        ]
        if problems:
            result.error = "; ".join(problems)
        else:
            wh.publish(namespace, name, path, version, int(m["rows"]))
            result.status = "loaded"
    except Exception as exc:
        result.error = f"{type(exc).__name__}: {exc}"
    result.row_count = wh.row_count(namespace, name)
    if result.status != "loaded" and raise_on_failure:
        raise LoadFailed(result)
    return result


def _resumed(wh: Warehouse, namespace: str, name: str, version: str, label: str, layer: str) -> LoadResult | None:
    if wh.current_version(namespace, name) == version:
        return LoadResult(label, layer, "loaded", wh.row_count(namespace, name))
    return None


def stage_load(
    source: DataFrame,
    spec: TableSpec,
    wh: Warehouse,
    load_time: dt.datetime,
    force_nullable: bool = True,
    raise_on_failure: bool = True,
    overrides: dict[str, T.DataType] | None = None,
) -> LoadResult:
    """Fully reload ``Stage.<schema>_<object>`` from ``source``, conformed and stamped.

    Fails (keeping the previous stage rows) if a value does not fit, a key part
    or required column is NULL, or two rows share a key.
    """
    name, label = spec.stage_name, f"{STAGE}.{spec.stage_name}"
    version = load_version(load_time)
    staged = stamp_audit(conform_types(business_columns(source), spec, overrides), load_time)
    wh.ensure_table(STAGE, name, staged.drop("violations").schema)
    done = _resumed(wh, STAGE, name, version, label, "stage")
    if done:
        return done
    return _write_checked(
        wh, staged, STAGE, name, version, label=label, layer="stage", key=spec.key,
        required=spec.required(force_nullable), violations="violations", raise_on_failure=raise_on_failure,
    )


def publish_load(
    stage: DataFrame,
    wh: Warehouse,
    schema: str,
    table: str,
    key: list[str],
    version: str | None = None,
    raise_on_failure: bool = True,
) -> LoadResult:
    """Fully replace ``<schema>.<table>`` with the stage rows, audit values copied unchanged.

    An existing target keeps its column list; its rows become the stage rows.
    Stored range-partitioned and sorted by ``key``.
    """
    label = f"{schema}.{table}"
    created = wh.ensure_table(schema, table, stage.schema)
    version = version or f"u{uuid.uuid4().hex}"
    done = _resumed(wh, schema, table, version, label, "target")
    if done:
        return done
    rows = stage
    if not created:
        present = {c.lower(): c for c in stage.columns}
        rows = stage.select(*[
            (F.col(present[f.name.lower()]) if f.name.lower() in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in wh.read(schema, table).schema.fields
        ])
    return _write_checked(
        wh, rows, schema, table, version, label=label, layer="target", key=key, required=key,
        raise_on_failure=raise_on_failure,
    )


def full_load(
    source: DataFrame,
    wh: Warehouse,
    namespace: str,
    name: str,
    source_exprs: list[Column | str] | None = None,
    target_columns: list[str] | None = None,
) -> DataFrame:
    """Replace every row of a table with the source's rows, mapping columns by position.

    The i-th expression fills the i-th listed target column; unlisted target
    columns are NULL. An empty source leaves an empty table with its schema.
    Readers see the old rows or the new rows, never a mix or none.
    """
    exprs = [F.col(e) if isinstance(e, str) else e for e in (source_exprs or source.columns)]
    targets = target_columns or list(source.columns)
    if len(exprs) != len(targets):
        raise ValueError("source expressions and target columns differ in number")
    mapped = dict(zip([t.lower() for t in targets], exprs))
    if not wh.exists(namespace, name):
        wh.ensure_table(namespace, name, source.select(*[e.alias(t) for e, t in zip(exprs, targets)]).schema)
    schema = wh.read(namespace, name).schema
    rows = source.select(*[
        mapped.get(f.name.lower(), F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields
    ])
    _write_checked(wh, rows, namespace, name, f"u{uuid.uuid4().hex}", label=f"{namespace}.{name}", layer="target")
    return wh.read(namespace, name)


def checked_load(
    rows: DataFrame,
    spec: TableSpec,
    wh: Warehouse,
    force_nullable: bool = True,
    raise_on_failure: bool = True,
) -> LoadResult:
    """Conform ``rows`` to ``spec`` and publish them as ``<schema>.<table>`` only if every check passes."""
    conformed = conform_types(rows, spec)
    wh.ensure_table(spec.schema, spec.name, conformed.drop("violations").schema)
    return _write_checked(
        wh, conformed, spec.schema, spec.name, f"u{uuid.uuid4().hex}", label=spec.qualified_name, layer="target",
        key=spec.key, required=spec.required(force_nullable), violations="violations",
        raise_on_failure=raise_on_failure,
    )


def preview_load(source: DataFrame, target: DataFrame | None, spec: TableSpec, force_nullable: bool = True) -> DataFrame:
    """Dry run: rows to load and replace, and rows failing each check. Writes nothing.

    Three aggregations (source checks, key groups, target count); only their
    counts reach the driver.
    """
    spark = source.sparkSession
    required = spec.required(force_nullable)
    values, violations = conformed_columns(source, spec)
    checks = source.select(violations, any_null(required).alias("_null") if required else F.lit(False).alias("_null")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.size("violations") > 0).alias("type_violations"),
        F.count_if(F.col("_null")).alias("null_violations"),
    ).first()
    key = spec.key
    key_bad = key_counts(source, key).agg(key_violation_rows(source, key)).first()[0] if key else 0
    replaced = target.count() if target is not None else 0
    row = (spec.qualified_name, checks["rows"], replaced, checks["type_violations"], checks["null_violations"], int(key_bad))
    return spark.createDataFrame(
        [row],
        "table_name string, rows_to_load bigint, rows_replaced bigint, type_violations bigint, "
        "null_violations bigint, key_violations bigint",
    )


def write_keyed(df: DataFrame, path: str, key: list[str]) -> DataFrame:
    """Write ``df`` to ``path`` clustered by ``key``; return the folder read back in key order.

    Range partitioning gives each file a contiguous key range and the local
    sort orders rows within it, so Parquet min/max statistics skip files on
    key lookups. NULL key parts sort first. Rows with equal keys may span files.
    """
    order = [named(k) for k in key]
    df.repartitionByRange(*order, _row_hash(df)).sortWithinPartitions(*order).write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path).orderBy(*order)


def results_frame(spark: SparkSession, results: list[LoadResult]) -> DataFrame:
    return spark.createDataFrame([r.row() for r in results], RESULT_SCHEMA)


def quarantine_load(
    source: DataFrame,
    spec: TableSpec,
    wh: Warehouse,
    load_time: dt.datetime,
) -> DataFrame:
    """Load the rows that pass every check into stage and set the others aside.

    Exact repeated rows count once. A row's reason is ``type`` if a value does
    not fit, else ``null_key`` if a key part is NULL, else ``duplicate_key`` if
    another, different row has its key. Good rows, conformed and stamped, make
    up ``Stage.<schema>_<object>``; bad rows (source columns and reason) make
    up ``Quarantine.<schema>_<object>``. Returns the quarantine rows.

    Both layers are written in one pass into one version, partitioned by
    layer, and both tables are views over one pointer table. Publishing the
    version repoints that pointer: one catalog update, so readers see both new
    tables or both old ones. (The very first load of a table also defines the
    two views, one after the other.)
    """
    key = spec.key
    raw = business_columns(source)
    raw_cols = raw.columns
    if key:
        # One range shuffle on the key serves everything below: equal rows and
        # equal keys land in the same task, so dropping exact repeats, counting
        # the different rows of a key and the sorted write need no other shuffle.
        raw = raw.withColumn("_spread", _null_key_spread(raw, key)).repartitionByRange(*key, "_spread")
    raw = raw.distinct()
    values, violations = conformed_columns(raw, spec)
    classified = raw.select("*", *[v.alias(f"_c{i}") for i, v in enumerate(values)], violations)
    if key:
        classified = classified.withColumn("_rows_of_key", F.count(F.lit(1)).over(Window.partitionBy(*key, "_spread")))
        reason = (
            F.when(F.size("violations") > 0, F.lit("type"))
            .when(any_null(key), F.lit("null_key"))
            .when(F.col("_rows_of_key") > 1, F.lit("duplicate_key"))
        )
    else:
        reason = F.when(F.size("violations") > 0, F.lit("type"))
    classified = classified.withColumn("reason", reason)
    good = F.col("reason").isNull()
    audit = audit_values(load_time)
    stage_columns = spec.column_names + list(audit)
    stage_values = [F.col(f"_c{i}") for i in range(len(spec.columns))] + list(audit.values())
    combined = classified.select(
        F.when(good, F.lit("stage")).otherwise(F.lit("quarantine")).alias(LAYER),
        *[F.when(good, v).alias(f"s{i}") for i, v in enumerate(stage_values)],
        *[F.when(~good, F.col(c)).alias(f"q{i}") for i, c in enumerate(raw_cols)],
        F.col("reason").alias("q_reason"),
    )
    name = spec.stage_name
    pointer = (QUARANTINE, f"{name}__load")
    version = load_version(load_time)
    if wh.current_version(*pointer) != version:
        order = [LAYER] + [f"s{spec.column_names.index(k)}" for k in key]
        obs = Observation(f"quarantine-{uuid.uuid4().hex}")
        path = wh.new_path(*pointer, version)
        (
            combined.sortWithinPartitions(*order)
            .observe(obs, F.count(F.lit(1)).alias("rows"))
            .write.partitionBy(LAYER).parquet(path)
        )
        rows = int(obs.get["rows"])
        if rows:
            wh.publish(*pointer, path, version, rows)
        else:
            wh.publish_empty(*pointer, combined.schema, version)
    wh.couple(STAGE, name, pointer, "stage", [(f"s{i}", c) for i, c in enumerate(stage_columns)])
    wh.couple(QUARANTINE, name, pointer, "quarantine", [(f"q{i}", c) for i, c in enumerate(raw_cols)] + [("q_reason", "reason")])
    return wh.read(QUARANTINE, name)


def load_reconciliation(source: DataFrame, target: DataFrame, key: list[str]) -> DataFrame:
    """One row comparing row and key counts of a source and its loaded target.

    Both sides' keys are unioned and grouped once, so the comparison is a
    single shuffle on the key followed by one global aggregate.
    """
    sides = source.select(*key, F.lit(True).alias("_src")).unionByName(target.select(*key, F.lit(False).alias("_src")))
    per_key = sides.groupBy(*key).agg(
        F.count_if(F.col("_src")).alias("s"), F.count_if(~F.col("_src")).alias("t"),
    )
    full = ~any_null(key)
    s, t = F.col("s") > 0, F.col("t") > 0
    return per_key.agg(
        F.sum("s").cast("long").alias("source_rows"),
        F.sum("t").cast("long").alias("target_rows"),
        F.count_if(full & s).alias("source_keys"),
        F.count_if(full & t).alias("target_keys"),
        F.coalesce(F.sum(F.when(~full, F.col("s"))), F.lit(0)).cast("long").alias("source_null_keys"),
        F.count_if(full & s & ~t).alias("keys_only_in_source"),
        F.count_if(full & t & ~s).alias("keys_only_in_target"),
        F.count_if(full & s & t).alias("keys_in_both"),
    )


def source_target_diff(source: DataFrame, target: DataFrame, spec: TableSpec) -> DataFrame:
    """Per changed key: ``insert``, ``delete``, ``update`` or ``conflict`` against the target.

    Source rows with a NULL key part are ignored and exact repeats count once;
    source values are conformed to the declared types before comparing, NULL
    equals NULL and audit columns are ignored. Rows are shuffled as their key and
    digests, so no wide column leaves its task.
    """
    key = spec.key
    others = [c.name for c in spec.columns if c.name not in key]
    raw = business_columns(source).where(~any_null(key))
    values, _ = conformed_columns(raw, spec)
    src = raw.select(*values, row_digest(raw).alias("_raw"))
    tgt = target.select(*[F.col(c).cast(src.schema[c].dataType).alias(c) for c in spec.column_names])
    both = src.select(*key, F.xxhash64(row_digest(src, others) if others else F.lit(0)).alias("_v"), "_raw").unionByName(
        tgt.select(*key, F.xxhash64(row_digest(tgt, others) if others else F.lit(0)).alias("_v"), F.lit(None).cast("binary").alias("_raw"))
    ).distinct()
    from_source = F.col("_raw").isNotNull()
    per_key = both.groupBy(*key).agg(
        F.count_if(from_source).alias("ns"),
        F.count_if(~from_source).alias("nt"),
        F.max(F.when(from_source, F.col("_v"))).alias("sv"),
        F.max(F.when(~from_source, F.col("_v"))).alias("tv"),
    )
    change = (
        F.when(F.col("ns") > 1, F.lit("conflict"))
        .when(F.col("nt") == 0, F.lit("insert"))
        .when(F.col("ns") == 0, F.lit("delete"))
        .when(~F.col("sv").eqNullSafe(F.col("tv")), F.lit("update"))
    )
    return per_key.select(*key, change.alias("change")).where(F.col("change").isNotNull())
