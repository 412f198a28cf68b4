"""Catalog analytics over snapshots of many databases.

Ids are unique only within one database of one server, so every join carries
``server_name`` and ``database_id``. Names compare ignoring case and trailing
spaces; object types compare ignoring trailing spaces (``'U '`` is a table).
All inventories are one join plan over all databases at once; adaptive
execution broadcasts the small relations (databases, schemas, types) at run
time and sort-merges the large ones (objects, columns).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.functions import name_key
from loadwright.sources.catalog import Catalog

DB = ["server_name", "database_id"]
AUDIT_COLUMNS = ("CreateETLDate", "CreateETLKey")
STAGE_SCHEMA = "Stage"
LOAD_PREFIX = "FullLoad_"


def is_type(col: Column | str, code: str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.rtrim(c) == code


def select_databases(databases: DataFrame, user_only: bool = True, names: str | None = None) -> DataFrame:
    """Online databases (state 0), user databases only (id above 4) by default.

    ``names`` is a comma-separated list; items lose leading spaces and match
    ignoring case and trailing spaces. Listing a name twice adds no row, and an
    empty string keeps nothing.
    """
    cond = (F.col("state") == 0) & (F.col("database_id") > (4 if user_only else 0))
    if names is not None:
        items = [item.lstrip(" ") for item in names.split(",")] if names != "" else []
        if not items:
            cond = cond & F.lit(False)
        else:
            cond = cond & name_key("name").isin(*[name_key(F.lit(i)) for i in items])
    return databases.where(cond).select("server_name", "database_id", "name")


def union_catalogs(catalog: Catalog) -> dict[str, DataFrame]:
    """Every relation tagged with its database's name (NULL when the database row is absent).

    Rows are never dropped or merged: the names are reduced to one per server
    and database id before the left join, so it adds one column and no rows
    even when overlapping snapshots repeat a database.
    """
    names = catalog.databases.groupBy(*DB).agg(F.max("name").alias("database_name"))
    tagged = {}
    for rel, df in catalog.relations().items():
        if rel == "databases":
            tagged[rel] = df.withColumn("database_name", F.col("name"))
        else:
            tagged[rel] = df.join(names, DB, "left")
    return tagged


def tagged_objects(catalog: Catalog) -> DataFrame:
    """The objects relation of :func:`union_catalogs` in its published column order."""
    return union_catalogs(catalog)["objects"].select(
        *DB, "database_name", "object_id", "schema_id", "name", "type"
    )


def _schemas(catalog: Catalog, alias: str = "SchemaName") -> DataFrame:
    return catalog.schemas.select(*DB, "schema_id", F.col("name").alias(alias))


def table_inventory(catalog: Catalog, user_only: bool = True, names: str | None = None) -> DataFrame:
    """Server, database, schema and table name of every user table in the selected databases.

    Sorted by database, schema and table name ignoring case.
    """
    dbs = select_databases(catalog.databases, user_only, names).withColumnRenamed("name", "DbName")
    tables = catalog.objects.where(is_type("type", "U")).select(*DB, "schema_id", F.col("name").alias("TableName"))
    return (
        tables.join(dbs, DB)
        .join(_schemas(catalog), DB + ["schema_id"])
        .select(
            F.col("server_name").alias("ServerName"),
            F.col("database_id").alias("DatabaseId"),
            "DbName", "SchemaName", "TableName",
        )
        .orderBy(F.lower("DbName"), F.lower("SchemaName"), F.lower("TableName"))
    )


INVENTORY_COLUMNS = [
    "ServerName", "DatabaseId", "DbName", "SchemaName", "ObjectId", "ObjectName", "ColumnName",
    "ColumnOrdinal", "DataTypeName", "DataTypeLength", "DataTypePrecision", "DataTypeScale",
    "ColumnCollation", "ColumnNullable", "PrimaryKeyColumnOrdinal",
]


def primary_key_columns(catalog: Catalog) -> DataFrame:
    """``server_name, database_id, object_id, column_id, key_ordinal`` of every primary-key column."""
    pk_indexes = catalog.indexes.where(F.col("is_primary_key")).select(*DB, "object_id", "index_id")
    return catalog.index_columns.join(pk_indexes, DB + ["object_id", "index_id"]).select(
        *DB, "object_id", "column_id", "key_ordinal"
    )


def column_inventory_with_type(
    catalog: Catalog, schema: str | None = None, table: str | None = None, untyped: bool = False
) -> DataFrame:
    """:func:`column_inventory` plus the object's ``ObjectType`` and the column's ``SystemTypeId``.

    With ``untyped``, columns whose type is gone from the catalog are kept, with NULL as type name.
    """
    objects = catalog.objects.select(*DB, "object_id", "schema_id", F.col("name").alias("ObjectName"), F.col("type").alias("ObjectType"))
    if table is not None:
        objects = objects.where(name_key("ObjectName") == name_key(F.lit(table)))
    schemas = _schemas(catalog)
    if schema is not None:
        schemas = schemas.where(name_key("SchemaName") == name_key(F.lit(schema)))
    columns = catalog.columns.select(
        *DB, "object_id", "column_id", F.col("name").alias("ColumnName"), "user_type_id", "max_length",
        "precision", "scale", "collation_name", "is_nullable",
    )
    types = catalog.types.select(*DB, "user_type_id", F.col("name").alias("DataTypeName"), "system_type_id")
    dbs = catalog.databases.select(*DB, F.col("name").alias("DbName"))
    joined = (
        columns.join(objects, DB + ["object_id"])
        .join(schemas, DB + ["schema_id"])
        .join(types, DB + ["user_type_id"], "left" if untyped else "inner")
        .join(dbs, DB, "left")
        .join(primary_key_columns(catalog), DB + ["object_id", "column_id"], "left")
    )
    return joined.select(
        F.col("server_name").alias("ServerName"),
        F.col("database_id").alias("DatabaseId"),
        "DbName", "SchemaName",
        F.col("object_id").alias("ObjectId"),
        "ObjectName", "ColumnName",
        F.col("column_id").alias("ColumnOrdinal"),
        "DataTypeName",
        F.col("max_length").alias("DataTypeLength"),
        F.col("precision").alias("DataTypePrecision"),
        F.col("scale").alias("DataTypeScale"),
        F.col("collation_name").alias("ColumnCollation"),
        F.col("is_nullable").alias("ColumnNullable"),
        F.col("key_ordinal").alias("PrimaryKeyColumnOrdinal"),
        "ObjectType",
        F.col("system_type_id").alias("SystemTypeId"),
    )


def column_inventory(catalog: Catalog, schema: str | None = None, table: str | None = None) -> DataFrame:
    """Every column of every catalog object with its type, nullability, collation and key ordinal.

    ``schema`` and ``table`` filter by name (ignoring case and trailing
    spaces); ``None`` matches all.
    """
    return column_inventory_with_type(catalog, schema, table).select(*INVENTORY_COLUMNS)


def declared_type(name: Column, length: Column, precision: Column, scale: Column) -> Column:
    """Type declaration text such as ``nvarchar(50)`` or ``decimal(18,2)``.

    Character lengths of ``-1`` mean ``MAX``; n-types store two bytes per
    character. Other types are written by bare name, without parameters.
    """
    t = F.lower(name)

    def s(c: Column) -> Column:
        return c.cast("string")

    return (
        F.when(t == "datetime2", F.concat(name, F.lit("("), s(scale), F.lit(")")))
        .when(t.isin("decimal", "numeric"), F.concat(name, F.lit("("), s(precision), F.lit(","), s(scale), F.lit(")")))
        .when(t.isin("varchar", "char", "nvarchar", "nchar") & (length == -1), F.concat(name, F.lit("(MAX)")))
        .when(t.isin("varchar", "char"), F.concat(name, F.lit("("), s(length), F.lit(")")))
        .when(t.isin("nvarchar", "nchar"), F.concat(name, F.lit("("), s((length / F.lit(2)).cast("int")), F.lit(")")))
        .otherwise(name)
    )


def declare_types(inventory: DataFrame, force_nullable: bool = True) -> DataFrame:
    """Each inventoried column's declared type with its ``NULL`` or ``NOT NULL`` clause.

    Key columns are ``NOT NULL``; otherwise ``NULL`` when ``force_nullable``,
    else the source's nullability.
    """
    nullability = F.when(F.col("PrimaryKeyColumnOrdinal").isNotNull(), F.lit(" NOT NULL"))
    if force_nullable:
        nullability = nullability.otherwise(F.lit(" NULL"))
    else:
        nullability = nullability.when(F.col("ColumnNullable"), F.lit(" NULL")).otherwise(F.lit(" NOT NULL"))
    ddl = declared_type(
        F.col("DataTypeName"), F.col("DataTypeLength"), F.col("DataTypePrecision"), F.col("DataTypeScale")
    )
    return inventory.select(
        "ServerName", "DatabaseId", "ObjectId", "ColumnOrdinal", "ColumnName",
        F.concat(ddl, nullability).alias("DDLDataType"),
    )


def _affix(prefix: str, suffix: str) -> tuple[str, str]:
    if prefix and not prefix.endswith("_"):
        prefix += "_"
    if suffix and not suffix.startswith("_"):
        suffix = "_" + suffix
    return prefix, suffix


def load_manifest(inventory: DataFrame, key_prefix: str = "PK_", key_suffix: str = "") -> DataFrame:
    """One load specification per user table.

    ``inventory`` is :func:`column_inventory_with_type`. Audit columns are left
    out. Each table's columns are gathered into arrays: a table has at most a
    few thousand columns, so the per-group lists are bounded.
    """
    prefix, suffix = _affix(key_prefix, key_suffix)
    rows = inventory.where(is_type("ObjectType", "U")).where(
        ~F.lower("ColumnName").isin(*[a.lower() for a in AUDIT_COLUMNS])
    )
    key = F.col("PrimaryKeyColumnOrdinal")
    agg = rows.groupBy("ServerName", "DatabaseId", "ObjectId", "SchemaName", "ObjectName").agg(
        F.array_sort(F.collect_list(F.struct("ColumnOrdinal", "ColumnName"))).alias("c"),
        F.array_sort(F.collect_list(F.when(key.isNotNull(), F.struct(key.alias("o"), F.col("ColumnName"))))).alias("k"),
        F.array_sort(F.collect_list(F.when(key.isNull(), F.struct("ColumnOrdinal", "ColumnName")))).alias("n"),
    )
    schema, obj = F.col("SchemaName"), F.col("ObjectName")
    stage_name = F.concat(schema, F.lit("_"), obj)
    return agg.select(
        "ServerName", "DatabaseId", "ObjectId", "SchemaName", "ObjectName",
        F.col("c.ColumnName").alias("columns"),
        F.col("k.ColumnName").alias("key_columns"),
        F.col("n.ColumnName").alias("other_columns"),
        F.concat(F.lit(STAGE_SCHEMA + "."), stage_name).alias("stage_table"),
        F.concat(F.lit(prefix), stage_name, F.lit(suffix)).alias("key_name"),
        F.concat(F.lit(prefix + STAGE_SCHEMA + "_"), stage_name, F.lit(suffix)).alias("stage_key_name"),
        F.concat(F.lit(LOAD_PREFIX), obj).alias("load_name"),
        F.concat(F.lit(LOAD_PREFIX), stage_name).alias("stage_load_name"),
    )


def missing_objects(manifest: DataFrame, catalog: Catalog) -> DataFrame:
    """Objects a staged load needs that do not exist yet: tables (U), keys (PK), loads (P)."""
    schema, obj = F.col("SchemaName"), F.col("ObjectName")
    stage = F.lit(STAGE_SCHEMA)

    def want(s: Column, o: Column, kind: str) -> Column:
        return F.struct(s.alias("s"), o.alias("o"), F.lit(kind).alias("kind"))

    wanted = manifest.select(
        "ServerName", "DatabaseId",
        F.explode(F.array(
            want(schema, obj, "U"),
            want(stage, F.concat(schema, F.lit("_"), obj), "U"),
            want(schema, F.col("key_name"), "PK"),
            want(stage, F.col("stage_key_name"), "PK"),
            want(schema, F.col("load_name"), "P"),
            want(stage, F.col("stage_load_name"), "P"),
        )).alias("w"),
    ).select(
        "ServerName", "DatabaseId", F.col("w.s").alias("SchemaName"), F.col("w.o").alias("ObjectName"),
        F.col("w.kind").alias("kind"),
    )
    existing = catalog.objects.join(_schemas(catalog, "sname"), DB + ["schema_id"]).select(
        F.col("server_name").alias("ServerName"),
        F.col("database_id").alias("DatabaseId"),
        name_key("sname").alias("_s"),
        name_key("name").alias("_o"),
        F.rtrim("type").alias("kind"),
    )
    keys = ["ServerName", "DatabaseId", "_s", "_o", "kind"]
    return (
        wanted.withColumns({"_s": name_key("SchemaName"), "_o": name_key("ObjectName")})
        .join(existing, keys, "left_anti")
        .select("ServerName", "DatabaseId", "SchemaName", "ObjectName", "kind")
        .dropDuplicates()
    )


def stage_name_collisions(manifest: DataFrame) -> DataFrame:
    """Tables of one database that map to the same stage table name."""
    stage = name_key(F.concat(F.col("SchemaName"), F.lit("_"), F.col("ObjectName")))
    return (
        manifest.groupBy("ServerName", "DatabaseId", stage.alias("stage_name"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.array_sort(F.collect_list(F.concat(F.col("SchemaName"), F.lit("."), F.col("ObjectName")))).alias("tables"),
        )
        .where(F.col("n") >= 2)
        .select("ServerName", "DatabaseId", "stage_name", "tables")
    )


def tables_without_primary_key(catalog: Catalog) -> DataFrame:
    """User tables with no primary-key index, with their clustered-index flag and index count."""
    tables = catalog.objects.where(is_type("type", "U")).select(*DB, "object_id", "schema_id", F.col("name").alias("TableName"))
    pk = catalog.indexes.where(F.col("is_primary_key")).select(*DB, "object_id")
    idx = catalog.indexes.groupBy(*DB, "object_id").agg(
        F.max(F.col("index_id") == 1).alias("has_clustered_index"),
        F.count_if(F.col("index_id") != 0).alias("index_count"),
    )
    return (
        tables.join(pk, DB + ["object_id"], "left_anti")
        .join(_schemas(catalog), DB + ["schema_id"], "left")
        .join(idx, DB + ["object_id"], "left")
        .select(
            F.col("server_name").alias("ServerName"),
            F.col("database_id").alias("DatabaseId"),
            F.col("object_id").alias("ObjectId"),
            "SchemaName", "TableName",
            F.coalesce("has_clustered_index", F.lit(False)).alias("has_clustered_index"),
            F.coalesce("index_count", F.lit(0)).cast("long").alias("index_count"),
        )
    )


def catalog_type_census(catalog: Catalog) -> DataFrame:
    """Columns per declared type (lower-case name; NULL for a missing type) across all databases.

    Counted per object first, then per type, so the per-object maximum needs
    no second pass.
    """
    types = catalog.types.select(*DB, "user_type_id", F.lower("name").alias("type_name"))
    per_object = (
        catalog.columns.join(types, DB + ["user_type_id"], "left")
        .groupBy("type_name", *DB, "object_id")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_nullable")).alias("nullable"))
    )
    return per_object.groupBy("type_name").agg(
        F.sum("n").cast("long").alias("columns"),
        F.count(F.lit(1)).alias("objects"),
        (F.sum("nullable") / F.sum("n")).alias("nullable_share"),
        F.max("n").cast("long").alias("max_columns_per_object"),
    )


def widest_tables(catalog: Catalog, k: int = 10) -> DataFrame:
    """The ``k`` user tables with the most columns; ties by server, database and object id."""
    counts = catalog.columns.groupBy(*DB, "object_id").agg(F.count(F.lit(1)).alias("column_count"))
    tables = catalog.objects.where(is_type("type", "U")).select(*DB, "object_id", "schema_id", F.col("name").alias("TableName"))
    dbs = catalog.databases.select(*DB, F.col("name").alias("DbName"))
    return (
        tables.join(counts, DB + ["object_id"], "left")
        .join(dbs, DB, "left")
        .join(_schemas(catalog), DB + ["schema_id"], "left")
        .select(
            F.col("server_name").alias("ServerName"),
            F.col("database_id").alias("DatabaseId"),
            F.col("object_id").alias("ObjectId"),
            "DbName", "SchemaName", "TableName",
            F.coalesce("column_count", F.lit(0)).cast("long").alias("column_count"),
        )
        .orderBy(F.desc("column_count"), "ServerName", "DatabaseId", "ObjectId")
        .limit(k)
    )


def duplicate_table_names(catalog: Catalog) -> DataFrame:
    """Schema-qualified table names found in more than one database."""
    tables = catalog.objects.where(is_type("type", "U")).join(_schemas(catalog, "sname"), DB + ["schema_id"])
    per_db = tables.select(
        name_key("sname").alias("schema_name"), name_key("name").alias("table_name"), *DB
    ).distinct()
    return (
        per_db.groupBy("schema_name", "table_name")
        .agg(F.count(F.lit(1)).alias("databases"), F.count_distinct("server_name").alias("servers"))
        .where(F.col("databases") >= 2)
    )
