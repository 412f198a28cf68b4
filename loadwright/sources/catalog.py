"""Catalog snapshots.

A catalog is the set of seven system relations (databases, schemas, types,
objects, columns, indexes, index columns) taken from many servers. Every row
carries ``server_name`` and ``database_id`` because ids are unique only within
one database of one server.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, fields
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Relation name -> snapshot table name.
CATALOG_RELATIONS = {
    "databases": "catalog_databases",
    "schemas": "catalog_schemas",
    "types": "catalog_types",
    "objects": "catalog_objects",
    "columns": "catalog_columns",
    "indexes": "catalog_indexes",
    "index_columns": "catalog_index_columns",
}


@dataclass(frozen=True)
class Catalog:
    databases: DataFrame
    schemas: DataFrame
    types: DataFrame
    objects: DataFrame
    columns: DataFrame
    indexes: DataFrame
    index_columns: DataFrame

    def relations(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}


def load_catalog(spark: SparkSession, folder: str) -> Catalog:
    """Read the seven catalog snapshot tables from ``folder``."""
    base = folder.rstrip("/")
    return Catalog(**{rel: spark.read.parquet(f"{base}/{table}.parquet") for rel, table in CATALOG_RELATIONS.items()})


def load_catalogs(spark: SparkSession, folders: Iterable[str]) -> Catalog:
    """Read the catalog snapshots of many folders, one multi-path scan per relation.

    Each folder holds the seven snapshot tables of some servers and
    databases; rows already carry their server and database, so the scans are
    plain appends that keep every row.
    """
    bases = [f.rstrip("/") for f in folders]
    if not bases:
        raise ValueError("no catalog snapshot folders given")
    return Catalog(
        **{rel: spark.read.parquet(*[f"{b}/{table}.parquet" for b in bases]) for rel, table in CATALOG_RELATIONS.items()}
    )


def union_snapshots(catalogs: Iterable[Catalog]) -> Catalog:
    """Append the relations of several snapshots, keeping every row.

    Each snapshot already tags its rows with server and database, so the union
    is a plain ``unionByName`` per relation: one plan over all snapshots.
    """
    parts = list(catalogs)
    if not parts:
        raise ValueError("no catalog snapshots given")
    return Catalog(
        **{
            rel: reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [getattr(c, rel) for c in parts])
            for rel in CATALOG_RELATIONS
        }
    )


# Catalog views of a SQL Server database read for each relation; ``{db}`` is
# the database name. Databases come from the server-wide view.
SQLSERVER_CATALOG_QUERIES = {
    "databases": (
        "SELECT database_id, name, state, state_desc, collation_name, create_date, compatibility_level, "
        "is_read_only FROM sys.databases"
    ),
    "schemas": "SELECT schema_id, name, principal_id FROM [{db}].sys.schemas",
    "types": (
        "SELECT user_type_id, name, system_type_id, max_length, precision, scale, is_user_defined "
        "FROM [{db}].sys.types"
    ),
    "objects": (
        "SELECT object_id, schema_id, name, type, type_desc, parent_object_id, is_ms_shipped, create_date, "
        "modify_date FROM [{db}].sys.objects"
    ),
    "columns": (
        "SELECT object_id, column_id, name, user_type_id, max_length, precision, scale, collation_name, "
        "is_nullable, is_identity FROM [{db}].sys.columns"
    ),
    "indexes": "SELECT object_id, index_id, name, type_desc, is_primary_key, is_unique FROM [{db}].sys.indexes",
    "index_columns": (
        "SELECT object_id, index_id, index_column_id, column_id, key_ordinal, is_descending_key, "
        "is_included_column FROM [{db}].sys.index_columns"
    ),
}


def snapshot_catalog_jdbc(
    spark: SparkSession,
    url: str,
    server_name: str,
    databases: Iterable[tuple[int, str]],
    properties: dict | None = None,
    queries: dict[str, str] | None = None,
) -> Catalog:
    """Read a server's catalog over JDBC into a :class:`Catalog`.

    ``databases`` lists ``(database_id, name)`` pairs to read (for example the
    online user databases). Each per-database relation is one JDBC query whose
    rows are tagged with ``server_name`` and ``database_id``; the queries of
    all databases are appended into one plan, so Spark reads them in
    parallel instead of one database after another. Column names are
    lower-cased.
    """
    qs = queries or SQLSERVER_CATALOG_QUERIES
    props = dict(properties or {})
    dbs = list(databases)

    def read(query: str) -> DataFrame:
        df = spark.read.jdbc(url, f"({query}) q", properties=props)
        return df.toDF(*[c.lower() for c in df.columns])

    server = F.lit(server_name).alias("server_name")
    relations = {"databases": read(qs["databases"]).select(server, "*")}
    for rel in CATALOG_RELATIONS:
        if rel == "databases":
            continue
        parts = [
            read(qs[rel].format(db=name.replace("]", "]]"))).select(server, F.lit(db_id).cast("int").alias("database_id"), "*")
            for db_id, name in dbs
        ]
        relations[rel] = reduce(lambda a, b: a.unionByName(b), parts)
    return Catalog(**relations)
