"""Catalog analytics jobs over the seven ``catalog_*`` snapshot tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadwright.operators import catalog as ops
from loadwright.operators import drift, keys, references
from loadwright.sources import load_catalog, read_table

SALES_TABLES = ("region", "nation", "customer", "supplier", "part", "orders", "lineitem")

# Column inventory in DuckDB, shared by the test statements below.
_INVENTORY = """inv AS (
    SELECT c.server_name AS ServerName, c.database_id AS DatabaseId, d.name AS DbName, s.name AS SchemaName,
           c.object_id AS ObjectId, o.name AS ObjectName, c.name AS ColumnName, c.column_id AS ColumnOrdinal,
           t.name AS DataTypeName, c.max_length AS DataTypeLength, c.precision AS DataTypePrecision,
           c.scale AS DataTypeScale, c.collation_name AS ColumnCollation, c.is_nullable AS ColumnNullable,
           pk.key_ordinal AS PrimaryKeyColumnOrdinal, o.type AS ObjectType
    FROM catalog_columns c
    JOIN catalog_objects o ON o.server_name = c.server_name AND o.database_id = c.database_id AND o.object_id = c.object_id
    JOIN catalog_schemas s ON s.server_name = o.server_name AND s.database_id = o.database_id AND s.schema_id = o.schema_id
    JOIN catalog_types t ON t.server_name = c.server_name AND t.database_id = c.database_id AND t.user_type_id = c.user_type_id
    LEFT JOIN catalog_databases d ON d.server_name = c.server_name AND d.database_id = c.database_id
    LEFT JOIN (
        SELECT ic.server_name, ic.database_id, ic.object_id, ic.column_id, ic.key_ordinal
        FROM catalog_index_columns ic JOIN catalog_indexes i
          ON i.server_name = ic.server_name AND i.database_id = ic.database_id
         AND i.object_id = ic.object_id AND i.index_id = ic.index_id
        WHERE i.is_primary_key
    ) pk ON pk.server_name = c.server_name AND pk.database_id = c.database_id
        AND pk.object_id = c.object_id AND pk.column_id = c.column_id)"""

_MANIFEST = """man AS (
    SELECT ServerName, DatabaseId, ObjectId, SchemaName, ObjectName,
           list(ColumnName ORDER BY ColumnOrdinal) AS columns,
           coalesce(list(ColumnName ORDER BY PrimaryKeyColumnOrdinal) FILTER (WHERE PrimaryKeyColumnOrdinal IS NOT NULL), []) AS key_columns,
           coalesce(list(ColumnName ORDER BY ColumnOrdinal) FILTER (WHERE PrimaryKeyColumnOrdinal IS NULL), []) AS other_columns,
           'Stage.' || SchemaName || '_' || ObjectName AS stage_table,
           'PK_' || SchemaName || '_' || ObjectName AS key_name,
           'PK_Stage_' || SchemaName || '_' || ObjectName AS stage_key_name,
           'FullLoad_' || ObjectName AS load_name,
           'FullLoad_' || SchemaName || '_' || ObjectName AS stage_load_name
    FROM inv
    WHERE rtrim(ObjectType, ' ') = 'U' AND lower(ColumnName) NOT IN ('createetldate', 'createetlkey')
    GROUP BY ServerName, DatabaseId, ObjectId, SchemaName, ObjectName)"""

_SAME_DB = "{a}.server_name = {b}.server_name AND {a}.database_id = {b}.database_id"

SELECT_DATABASES_SQL = """
SELECT server_name, database_id, name FROM catalog_databases WHERE state = 0 AND database_id > 4
"""

UNION_CATALOGS_SQL = f"""
SELECT o.server_name, o.database_id, d.name AS database_name, o.object_id, o.schema_id, o.name, o.type
FROM catalog_objects o LEFT JOIN catalog_databases d ON {_SAME_DB.format(a='d', b='o')}
"""

TABLE_INVENTORY_SQL = f"""
SELECT o.server_name AS ServerName, o.database_id AS DatabaseId, d.name AS DbName, s.name AS SchemaName,
       o.name AS TableName
FROM catalog_objects o
JOIN catalog_databases d ON {_SAME_DB.format(a='d', b='o')}
JOIN catalog_schemas s ON {_SAME_DB.format(a='s', b='o')} AND s.schema_id = o.schema_id
WHERE rtrim(o.type, ' ') = 'U' AND d.state = 0 AND d.database_id > 4
ORDER BY lower(d.name), lower(s.name), lower(o.name)
"""

COLUMN_INVENTORY_SQL = f"""
WITH {_INVENTORY}
SELECT * EXCLUDE (ObjectType) FROM inv
"""

DECLARE_TYPES_SQL = f"""
WITH {_INVENTORY}
SELECT ServerName, DatabaseId, ObjectId, ColumnOrdinal, ColumnName,
       CASE WHEN lower(DataTypeName) = 'datetime2' THEN DataTypeName || '(' || DataTypeScale || ')'
            WHEN lower(DataTypeName) IN ('decimal', 'numeric') THEN DataTypeName || '(' || DataTypePrecision || ',' || DataTypeScale || ')'
            WHEN lower(DataTypeName) IN ('varchar', 'char', 'nvarchar', 'nchar') AND DataTypeLength = -1 THEN DataTypeName || '(MAX)'
            WHEN lower(DataTypeName) IN ('varchar', 'char') THEN DataTypeName || '(' || DataTypeLength || ')'
            WHEN lower(DataTypeName) IN ('nvarchar', 'nchar') THEN DataTypeName || '(' || (DataTypeLength // 2) || ')'
            ELSE DataTypeName END
       || CASE WHEN PrimaryKeyColumnOrdinal IS NOT NULL THEN ' NOT NULL' ELSE ' NULL' END AS DDLDataType
FROM inv
"""

LOAD_MANIFEST_SQL = f"""
WITH {_INVENTORY}, {_MANIFEST}
SELECT * FROM man
"""

MISSING_OBJECTS_SQL = f"""
WITH {_INVENTORY}, {_MANIFEST},
wanted AS (
    SELECT ServerName, DatabaseId, SchemaName, ObjectName, 'U' AS kind FROM man
    UNION ALL SELECT ServerName, DatabaseId, 'Stage', SchemaName || '_' || ObjectName, 'U' FROM man
    UNION ALL SELECT ServerName, DatabaseId, SchemaName, key_name, 'PK' FROM man
    UNION ALL SELECT ServerName, DatabaseId, 'Stage', stage_key_name, 'PK' FROM man
    UNION ALL SELECT ServerName, DatabaseId, SchemaName, load_name, 'P' FROM man
    UNION ALL SELECT ServerName, DatabaseId, 'Stage', stage_load_name, 'P' FROM man),
existing AS (
    SELECT o.server_name, o.database_id, lower(rtrim(s.name, ' ')) AS sk, lower(rtrim(o.name, ' ')) AS ok,
           rtrim(o.type, ' ') AS kind
    FROM catalog_objects o JOIN catalog_schemas s ON {_SAME_DB.format(a='s', b='o')} AND s.schema_id = o.schema_id)
SELECT DISTINCT w.* FROM wanted w
WHERE NOT EXISTS (
    SELECT 1 FROM existing e
    WHERE e.server_name = w.ServerName AND e.database_id = w.DatabaseId AND e.kind = w.kind
      AND e.sk = lower(rtrim(w.SchemaName, ' ')) AND e.ok = lower(rtrim(w.ObjectName, ' ')))
"""

STAGE_NAME_COLLISIONS_SQL = f"""
WITH {_INVENTORY}, {_MANIFEST}
SELECT ServerName, DatabaseId, lower(rtrim(SchemaName || '_' || ObjectName, ' ')) AS stage_name,
       list(SchemaName || '.' || ObjectName ORDER BY SchemaName || '.' || ObjectName) AS tables
FROM man GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""

TABLES_WITHOUT_PRIMARY_KEY_SQL = f"""
SELECT o.server_name AS ServerName, o.database_id AS DatabaseId, o.object_id AS ObjectId,
       s.name AS SchemaName, o.name AS TableName,
       coalesce((SELECT bool_or(i.index_id = 1) FROM catalog_indexes i
                 WHERE {_SAME_DB.format(a='i', b='o')} AND i.object_id = o.object_id), false) AS has_clustered_index,
       (SELECT count(*) FROM catalog_indexes i
         WHERE {_SAME_DB.format(a='i', b='o')} AND i.object_id = o.object_id AND i.index_id <> 0) AS index_count
FROM catalog_objects o
LEFT JOIN catalog_schemas s ON {_SAME_DB.format(a='s', b='o')} AND s.schema_id = o.schema_id
WHERE rtrim(o.type, ' ') = 'U'
  AND NOT EXISTS (SELECT 1 FROM catalog_indexes i
                  WHERE {_SAME_DB.format(a='i', b='o')} AND i.object_id = o.object_id AND i.is_primary_key)
"""

CATALOG_TYPE_CENSUS_SQL = f"""
WITH c AS (
    SELECT c.*, lower(t.name) AS type_name FROM catalog_columns c
    LEFT JOIN catalog_types t ON {_SAME_DB.format(a='t', b='c')} AND t.user_type_id = c.user_type_id),
per_obj AS (
    SELECT type_name, server_name, database_id, object_id, count(*) AS n FROM c GROUP BY ALL)
SELECT type_name, count(*) AS columns,
       count(DISTINCT (server_name, database_id, object_id)) AS objects,
       avg(CASE WHEN is_nullable THEN 1.0 ELSE 0.0 END) AS nullable_share,
       (SELECT max(n) FROM per_obj p WHERE p.type_name IS NOT DISTINCT FROM c.type_name) AS max_columns_per_object
FROM c GROUP BY type_name
"""

WIDEST_TABLES_SQL = f"""
SELECT o.server_name AS ServerName, o.database_id AS DatabaseId, o.object_id AS ObjectId, d.name AS DbName,
       s.name AS SchemaName, o.name AS TableName,
       (SELECT count(*) FROM catalog_columns c WHERE {_SAME_DB.format(a='c', b='o')} AND c.object_id = o.object_id) AS column_count
FROM catalog_objects o
LEFT JOIN catalog_databases d ON {_SAME_DB.format(a='d', b='o')}
LEFT JOIN catalog_schemas s ON {_SAME_DB.format(a='s', b='o')} AND s.schema_id = o.schema_id
WHERE rtrim(o.type, ' ') = 'U'
ORDER BY column_count DESC, ServerName, DatabaseId, ObjectId
LIMIT 10
"""

DUPLICATE_TABLE_NAMES_SQL = f"""
SELECT lower(rtrim(s.name, ' ')) AS schema_name, lower(rtrim(o.name, ' ')) AS table_name,
       count(DISTINCT (o.server_name, o.database_id)) AS databases, count(DISTINCT o.server_name) AS servers
FROM catalog_objects o JOIN catalog_schemas s ON {_SAME_DB.format(a='s', b='o')} AND s.schema_id = o.schema_id
WHERE rtrim(o.type, ' ') = 'U'
GROUP BY 1, 2 HAVING count(DISTINCT (o.server_name, o.database_id)) >= 2
"""

SCHEMA_DRIFT_SQL = """
WITH c AS (SELECT DISTINCT ON (capture_time, server_name, database_name, schema_name, table_name, lower(rtrim(column_name, ' '))) *,
                  lower(rtrim(column_name, ' ')) AS key, lower(type_name) AS kind,
                  CASE WHEN lower(type_name) = 'datetime2' THEN type_name || '(' || scale || ')'
                       WHEN lower(type_name) IN ('decimal', 'numeric') THEN type_name || '(' || precision || ',' || scale || ')'
                       WHEN lower(type_name) IN ('varchar', 'char', 'nvarchar', 'nchar') AND max_length = -1 THEN type_name || '(MAX)'
                       WHEN lower(type_name) IN ('varchar', 'char') THEN type_name || '(' || max_length || ')'
                       WHEN lower(type_name) IN ('nvarchar', 'nchar') THEN type_name || '(' || max_length // 2 || ')'
                       ELSE type_name END || CASE WHEN is_nullable THEN ' NULL' ELSE ' NOT NULL' END AS declared
           FROM column_captures ORDER BY column_ordinal),
p AS (SELECT *, lag(capture_time) OVER (PARTITION BY server_name, database_name ORDER BY capture_time) AS before_time
      FROM (SELECT DISTINCT server_name, database_name, capture_time FROM c)),
n AS (SELECT c.*, p.before_time FROM c JOIN p USING (server_name, database_name, capture_time) WHERE p.before_time IS NOT NULL),
o AS (SELECT c.* EXCLUDE (capture_time), p.capture_time, p.before_time
      FROM c JOIN p ON p.server_name = c.server_name AND p.database_name = c.database_name AND p.before_time = c.capture_time),
nt AS (SELECT DISTINCT server_name, database_name, schema_name, table_name, capture_time FROM n),
ot AS (SELECT DISTINCT server_name, database_name, schema_name, table_name, capture_time FROM o),
pairs AS (SELECT server_name, database_name, schema_name, table_name, capture_time, n.column_name AS new_name, o.column_name AS old_name,
                 n.declared AS new_type, o.declared AS old_type,
                 (n.kind, n.max_length, n.precision, n.scale, n.is_nullable) IS DISTINCT FROM (o.kind, o.max_length, o.precision, o.scale, o.is_nullable) AS differs
          FROM n FULL JOIN o USING (server_name, database_name, schema_name, table_name, capture_time, key)
          SEMI JOIN (FROM nt INTERSECT FROM ot) USING (server_name, database_name, schema_name, table_name, capture_time))
SELECT server_name, database_name, schema_name, table_name, coalesce(new_name, old_name) AS column_name, capture_time AS captured_at,
       CASE WHEN old_name IS NULL THEN 'column added' WHEN new_name IS NULL THEN 'column dropped' ELSE 'column changed' END AS change, old_type, new_type
FROM pairs WHERE differs
UNION ALL
SELECT server_name, database_name, schema_name, table_name, NULL, capture_time, 'table added', NULL, NULL FROM (FROM nt EXCEPT FROM ot)
UNION ALL
SELECT server_name, database_name, schema_name, table_name, NULL, capture_time, 'table dropped', NULL, NULL FROM (FROM ot EXCEPT FROM nt)
"""


def select_databases(spark: SparkSession, tables: str) -> DataFrame:
    """Online user databases of every server."""
    return ops.select_databases(load_catalog(spark, tables).databases)


def union_catalogs(spark: SparkSession, tables: str) -> DataFrame:
    """Catalog objects of all databases, tagged with their database name."""
    return ops.tagged_objects(load_catalog(spark, tables))


def table_inventory(spark: SparkSession, tables: str) -> DataFrame:
    """User tables of the online user databases."""
    return ops.table_inventory(load_catalog(spark, tables))


def column_inventory(spark: SparkSession, tables: str) -> DataFrame:
    """Every column of every catalog object."""
    return ops.column_inventory(load_catalog(spark, tables))


def declare_types(spark: SparkSession, tables: str) -> DataFrame:
    """Declared type of every inventoried column."""
    return ops.declare_types(ops.column_inventory(load_catalog(spark, tables)))


def _manifest(spark: SparkSession, tables: str) -> DataFrame:
    return ops.load_manifest(ops.column_inventory_with_type(load_catalog(spark, tables)))


def load_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """Load specification of every user table."""
    return _manifest(spark, tables)


def missing_objects(spark: SparkSession, tables: str) -> DataFrame:
    """Stage tables, keys and load routines that staged loads still need."""
    return ops.missing_objects(_manifest(spark, tables), load_catalog(spark, tables))


def stage_name_collisions(spark: SparkSession, tables: str) -> DataFrame:
    """Tables of one database sharing a stage table name."""
    return ops.stage_name_collisions(_manifest(spark, tables))


def tables_without_primary_key(spark: SparkSession, tables: str) -> DataFrame:
    """User tables without a primary key."""
    return ops.tables_without_primary_key(load_catalog(spark, tables))


def catalog_type_census(spark: SparkSession, tables: str) -> DataFrame:
    """Column counts per declared type."""
    return ops.catalog_type_census(load_catalog(spark, tables))


def widest_tables(spark: SparkSession, tables: str) -> DataFrame:
    """The ten user tables with the most columns."""
    return ops.widest_tables(load_catalog(spark, tables))


def duplicate_table_names(spark: SparkSession, tables: str) -> DataFrame:
    """Schema-qualified table names present in several databases."""
    return ops.duplicate_table_names(load_catalog(spark, tables))


def schema_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Tables and columns added, dropped or changed between captures of each database."""
    return drift.schema_drift(read_table(spark, tables, "column_captures"))


def discover_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Column sets that could be the primary key of each extracted table."""
    return keys.discover_keys(read_table(spark, tables, "table_extracts"))


def discover_references(spark: SparkSession, tables: str) -> DataFrame:
    """Which columns of the sales tables refer to a key of another."""
    return references.discover_references({name: read_table(spark, tables, name) for name in SALES_TABLES})
