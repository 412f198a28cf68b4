"""Table specifications and the checks a load enforces.

A :class:`TableSpec` is one table's declared columns (type, length,
precision, scale, nullability) and primary key, read from the catalog. It is
the only thing collected to the driver, and its size is bounded by the
number of columns of one table.

Parquet tables in Spark enforce neither declared lengths nor primary keys,
so the checks are ordinary DataFrame jobs: conforming casts values and flags
those that do not fit, and key checks aggregate on the key before anything
joins back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadwright.functions import name_key, named, truncate_fraction
from loadwright.operators.catalog import AUDIT_COLUMNS, column_inventory_with_type
from loadwright.sources.catalog import Catalog

CHARACTER_TYPES = ("char", "varchar", "nchar", "nvarchar")
PADDED_TYPES = ("char", "nchar")
WIDE_TYPES = ("nchar", "nvarchar")
BINARY_TYPES = ("binary", "varbinary", "image")

# Spark type of each declared type written by bare name. decimal/numeric,
# datetime2 and the character types take their parameters from the column.
SPARK_TYPES: dict[str, T.DataType] = {
    "bit": T.BooleanType(),
    "tinyint": T.ShortType(),
    "smallint": T.ShortType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "real": T.FloatType(),
    "float": T.DoubleType(),
    "money": T.DecimalType(19, 4),
    "smallmoney": T.DecimalType(10, 4),
    "date": T.DateType(),
    "datetime": T.TimestampNTZType(),
    "smalldatetime": T.TimestampNTZType(),
    "datetime2": T.TimestampNTZType(),
    "datetimeoffset": T.TimestampType(),
    "binary": T.BinaryType(),
    "varbinary": T.BinaryType(),
    "image": T.BinaryType(),
    "uniqueidentifier": T.StringType(),
    "xml": T.StringType(),
    "text": T.StringType(),
    "ntext": T.StringType(),
    "time": T.StringType(),
    "sysname": T.StringType(),
    "char": T.StringType(),
    "varchar": T.StringType(),
    "nchar": T.StringType(),
    "nvarchar": T.StringType(),
}


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    type_name: str
    length: int = -1
    precision: int = 0
    scale: int = 0
    nullable: bool = True
    key_ordinal: int | None = None
    base_type: str | None = None

    @property
    def kind(self) -> str:
        """Lower-case type name; an alias type not known here is treated as its base system type."""
        name = self.type_name.lower()
        if name not in SPARK_TYPES and name not in ("decimal", "numeric") and self.base_type:
            return self.base_type.lower()
        return name

    @property
    def limit(self) -> int | None:
        """Most characters (or bytes, for binary types) a value may hold; ``None`` for MAX."""
        if self.length is None or self.length < 0:
            return None
        if self.kind in WIDE_TYPES:
            return self.length // 2
        if self.kind in CHARACTER_TYPES or self.kind in BINARY_TYPES:
            return self.length
        return None

    def spark_type(self, overrides: dict[str, T.DataType] | None = None) -> T.DataType:
        if overrides and self.kind in overrides:
            return overrides[self.kind]
        if self.kind in ("decimal", "numeric"):
            return T.DecimalType(self.precision, self.scale)
        if self.kind in SPARK_TYPES:
            return SPARK_TYPES[self.kind]
        raise ValueError(f"no Spark type for declared type {self.type_name!r} of column {self.name!r}")


@dataclass(frozen=True)
class TableSpec:
    schema: str
    name: str
    columns: tuple[ColumnSpec, ...]
    server: str | None = None
    database: str | None = None

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def key(self) -> list[str]:
        keyed = [c for c in self.columns if c.key_ordinal is not None]
        return [c.name for c in sorted(keyed, key=lambda c: c.key_ordinal)]

    @property
    def qualified_name(self) -> str:
        return f"{self.schema}.{self.name}"

    @property
    def stage_name(self) -> str:
        return f"{self.schema}_{self.name}"

    def required(self, force_nullable: bool = True) -> list[str]:
        """Columns that may not hold NULL: the key, plus NOT NULL columns unless forced nullable."""
        key = set(self.key)
        return [c.name for c in self.columns if c.name in key or (not force_nullable and not c.nullable)]


def _spec_from_rows(rows: list) -> TableSpec:
    places = {(r.ServerName, r.DbName, r.SchemaName, r.ObjectName) for r in rows}
    if len(places) > 1:
        raise ValueError(f"table is ambiguous: {sorted(places)}")
    server_name, db_name, schema_name, object_name = places.pop()
    cols = tuple(
        ColumnSpec(
            name=r.ColumnName,
            type_name=r.DataTypeName or "",
            length=r.DataTypeLength,
            precision=r.DataTypePrecision,
            scale=r.DataTypeScale,
            nullable=bool(r.ColumnNullable),
            key_ordinal=r.PrimaryKeyColumnOrdinal,
            base_type=r.BaseTypeName,
        )
        for r in sorted(rows, key=lambda r: r.ColumnOrdinal)
    )
    return TableSpec(schema_name, object_name, cols, server_name, db_name)


def _spec_inventory(catalog: Catalog, schema: str | None = None, table: str | None = None) -> DataFrame:
    inv = column_inventory_with_type(catalog, schema, table, untyped=True)
    base = catalog.types.where(F.col("user_type_id") == F.col("system_type_id")).select(
        F.col("server_name").alias("ServerName"), F.col("database_id").alias("DatabaseId"),
        F.col("system_type_id").alias("SystemTypeId"), F.col("name").alias("BaseTypeName"),
    )
    return inv.join(base, ["ServerName", "DatabaseId", "SystemTypeId"], "left").where(
        ~F.lower("ColumnName").isin(*[a.lower() for a in AUDIT_COLUMNS])
    )


def table_spec(
    catalog: Catalog,
    schema: str,
    table: str,
    server: str | None = None,
    database: str | None = None,
) -> TableSpec:
    """Read one table's spec from the catalog (audit columns excluded)."""
    inv = _spec_inventory(catalog, schema, table)
    if server is not None:
        inv = inv.where(name_key("ServerName") == name_key(F.lit(server)))
    if database is not None:
        inv = inv.where(name_key("DbName") == name_key(F.lit(database)))
    rows = inv.collect()
    if not rows:
        raise ValueError(f"table {schema}.{table} not found in the catalog")
    return _spec_from_rows(rows)


def table_specs(catalog: Catalog, refs: list[tuple[str, str, str, str]]) -> dict[tuple[str, str, str, str], TableSpec]:
    """Specs of many ``(server, database, schema, table)`` tables, read in one job.

    The wanted names are semi-joined to the column inventory, so only those
    tables' columns (each table bounded by its width) reach the driver.
    """
    if not refs:
        return {}
    spark = catalog.columns.sparkSession
    wanted = spark.createDataFrame(
        [tuple(refs[i]) + (i,) for i in range(len(refs))],
        "w_server string, w_database string, w_schema string, w_table string, w_ref int",
    ).select(
        *[name_key(c).alias(c) for c in ("w_server", "w_database", "w_schema", "w_table")], "w_ref"
    )
    inv = _spec_inventory(catalog)
    cond = (
        (name_key("ServerName") == F.col("w_server")) & (name_key("DbName") == F.col("w_database"))
        & (name_key("SchemaName") == F.col("w_schema")) & (name_key("ObjectName") == F.col("w_table"))
    )
    rows = inv.join(F.broadcast(wanted), cond).collect()
    grouped: dict[int, list] = {}
    for r in rows:
        grouped.setdefault(r.w_ref, []).append(r)
    missing = [refs[i] for i in range(len(refs)) if i not in grouped]
    if missing:
        raise ValueError(f"tables not found in the catalog: {missing}")
    return {refs[i]: _spec_from_rows(grouped[i]) for i in range(len(refs))}


def conform_column(value: Column, spec: ColumnSpec, overrides: dict[str, T.DataType] | None = None) -> tuple[Column, Column]:
    """``(conformed value, fits)`` for one column.

    A value fits when the declared type holds it: no decimal overflow, at most
    ``n`` characters (code points) or bytes, a successful cast. NULL always
    fits. A value that does not fit becomes NULL. ``datetime2(s)`` is cut to
    ``s`` fractional digits and ``char``/``nchar`` are right-padded with spaces.
    """
    kind = spec.kind
    target = spec.spark_type(overrides)
    limit = spec.limit
    if kind in CHARACTER_TYPES or kind in BINARY_TYPES:
        text = value if kind in BINARY_TYPES else value.cast("string")
        fits = value.isNull() | (F.length(text) <= limit) if limit is not None else F.lit(True)
        kept = F.rpad(text, limit, " ") if (kind in PADDED_TYPES and limit is not None) else text
        return F.when(fits, kept), fits
    cast = value.try_cast(target)
    fits = value.isNull() | cast.isNotNull()
    if kind == "tinyint":
        fits = value.isNull() | F.coalesce(cast.between(0, 255), F.lit(False))
        cast = F.when(fits, cast)
    if kind == "datetime2":
        cast = truncate_fraction(cast, spec.scale)
    return cast, fits


def conformed_columns(
    df: DataFrame, spec: TableSpec, overrides: dict[str, T.DataType] | None = None
) -> tuple[list[Column], Column]:
    """Conformed spec columns (aliased by name, in declared order) and the ``violations`` array."""
    present = {c.lower(): c for c in df.columns}
    values, flags = [], []
    for col in spec.columns:
        src = present.get(col.name.lower())
        source = named(src) if src else F.lit(None).cast(col.spark_type(overrides))
        value, fits = conform_column(source, col, overrides)
        values.append(value.alias(col.name))
        flags.append(F.when(~fits, F.lit(col.name)))
    return values, F.array_compact(F.array(*flags)).cast("array<string>").alias("violations")


def conform_types(df: DataFrame, spec: TableSpec, overrides: dict[str, T.DataType] | None = None) -> DataFrame:
    """Spec columns in declared order and types, plus ``violations``.

    ``violations`` lists, in column order, the columns whose value did not fit
    (empty when all fit). Source columns missing from the spec are dropped;
    spec columns missing from the source are NULL. Strings are not trimmed.
    """
    values, violations = conformed_columns(df, spec, overrides)
    return df.select(*values, violations)


def null_columns(columns: list[str]) -> Column:
    """Names of the given columns that are NULL in this row, in order."""
    if not columns:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(named(c).isNull(), F.lit(c)) for c in columns])).cast("array<string>")


def null_violations(df: DataFrame, spec: TableSpec, force_nullable: bool = True) -> DataFrame:
    """Rows with NULL in a required column, with ``null_columns`` naming them."""
    required = spec.required(force_nullable)
    return df.withColumn("null_columns", null_columns(required)).where(F.size("null_columns") > 0)


def any_null(columns: list[str]) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | named(c).isNull()
    return cond


def key_counts(df: DataFrame, key: list[str]) -> DataFrame:
    """Rows per key value, NULL being a value. Partial aggregation makes a hot key cheap."""
    return df.groupBy(*map(named, key)).agg(F.count(F.lit(1)).alias("rows"))


def row_digest(df: DataFrame, columns: list[str] | None = None) -> Column:
    """SHA-256 of a row's values in ``columns`` (default: all): equal rows have equal digests, NULL equals NULL."""

    def text(name: str) -> Column:
        kind, col = df.schema[name].dataType, named(name)
        if isinstance(kind, T.BinaryType):
            return F.hex(col)
        if isinstance(kind, (T.FloatType, T.DoubleType)):
            return (col + F.lit(0.0)).cast("string")  # 0.0 and -0.0 are equal
        if isinstance(kind, T.TimestampType):
            return F.unix_micros(col).cast("string")
        if isinstance(kind, (T.ArrayType, T.MapType, T.StructType)):
            return F.to_json(col)
        return col.cast("string")

    return F.unhex(F.sha2(F.to_json(F.array(*[text(c) for c in columns or df.columns])), 256))


def key_violations(df: DataFrame, key: list[str]) -> DataFrame:
    """Key values that are NULL or held by more than one row.

    ``rows`` counts every row of the group, ``distinct_rows`` the different
    rows in it. The source is read once and each row shuffled as its key and a
    digest, so wide columns stay where they are and the rows of a busy key are
    counted by many tasks.
    """
    rows = df.select(*key, row_digest(df).alias("_row")).groupBy(*key, "_row").agg(F.count(F.lit(1)).alias("_n"))
    groups = rows.groupBy(*key).agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return groups.where((F.col("rows") > 1) | any_null(key))


def key_violation_rows(df: DataFrame, key: list[str]) -> Column:
    """Aggregate over :func:`key_counts`: rows whose key has a NULL part or is held by another row."""
    return F.coalesce(F.sum(F.when((F.col("rows") > 1) | any_null(key), F.col("rows"))), F.lit(0)).cast("long")


def null_profile(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Declared nullability against the NULLs present, one row per declared column.

    One pass computes every column's NULL count; the per-column rows are then
    built from that single row.
    """
    key = set(spec.key)
    present = {c.lower(): c for c in df.columns}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, col in enumerate(spec.columns):
        src = present.get(col.name.lower())
        aggs.append((F.count_if(F.col(src).isNull()) if src else F.count(F.lit(1))).alias(f"_n{i}"))
    counts = df.agg(*aggs)
    rows = F.explode(
        F.array(*[
            F.struct(
                F.lit(col.name).alias("column_name"),
                F.lit(col.nullable).alias("declared_nullable"),
                F.lit(col.name in key).alias("is_key"),
                F.col(f"_n{i}").alias("nulls"),
            )
            for i, col in enumerate(spec.columns)
        ])
    ).alias("c")
    return counts.select(F.col("_rows").alias("rows"), rows).select(
        "c.column_name", "c.declared_nullable", "c.is_key", "rows", "c.nulls",
        ((F.col("c.nulls") > 0) & (F.col("c.is_key") | ~F.col("c.declared_nullable"))).alias("violates"),
    )


def load_validation_report(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Every reason a staged load would fail, counted per check and column.

    ``type``: values that do not fit, per column. ``null``: NULLs in a key
    column. ``key``: rows whose key has a NULL part or is held by another row.
    Only checks with violating rows appear.
    """
    conformed = conform_types(df, spec)
    key = spec.key
    type_counts = conformed.agg(*[
        F.count_if(F.array_contains("violations", c.name)).alias(f"_t{i}") for i, c in enumerate(spec.columns)
    ])
    type_rows = type_counts.select(F.explode(F.array(*[
        F.struct(F.lit("type").alias("check"), F.lit(c.name).alias("column_name"), F.col(f"_t{i}").alias("violating_rows"))
        for i, c in enumerate(spec.columns)
    ])).alias("r")).select("r.*")
    parts = [type_rows]
    if key:
        null_counts = df.agg(*[F.count_if(F.col(k).isNull()).alias(f"_k{i}") for i, k in enumerate(key)])
        parts.append(null_counts.select(F.explode(F.array(*[
            F.struct(F.lit("null").alias("check"), F.lit(k).alias("column_name"), F.col(f"_k{i}").alias("violating_rows"))
            for i, k in enumerate(key)
        ])).alias("r")).select("r.*"))
        parts.append(key_counts(df, key).agg(key_violation_rows(df, key).alias("violating_rows")).select(
            F.lit("key").alias("check"), F.lit(",".join(key)).alias("column_name"), "violating_rows"
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("violating_rows") > 0)
