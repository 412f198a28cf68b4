import pytest
from pyspark.sql import functions as F

from loadwright.operators import catalog as ops
from loadwright.plans import catalog as jobs
from loadwright.sources import load_catalog
from tests.oracle import assert_matches

CASES = [
    (jobs.select_databases, jobs.SELECT_DATABASES_SQL),
    (jobs.union_catalogs, jobs.UNION_CATALOGS_SQL),
    (jobs.table_inventory, jobs.TABLE_INVENTORY_SQL),
    (jobs.column_inventory, jobs.COLUMN_INVENTORY_SQL),
    (jobs.declare_types, jobs.DECLARE_TYPES_SQL),
    (jobs.load_manifest, jobs.LOAD_MANIFEST_SQL),
    (jobs.missing_objects, jobs.MISSING_OBJECTS_SQL),
    (jobs.stage_name_collisions, jobs.STAGE_NAME_COLLISIONS_SQL),
    (jobs.tables_without_primary_key, jobs.TABLES_WITHOUT_PRIMARY_KEY_SQL),
    (jobs.catalog_type_census, jobs.CATALOG_TYPE_CENSUS_SQL),
    (jobs.widest_tables, jobs.WIDEST_TABLES_SQL),
    (jobs.duplicate_table_names, jobs.DUPLICATE_TABLE_NAMES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_matches(job(spark, tables), tables, sql)


def test_table_inventory_sorted_ignoring_case(spark, sf001):
    rows = jobs.table_inventory(spark, sf001).collect()
    keys = [(r.DbName.lower(), r.SchemaName.lower(), r.TableName.lower()) for r in rows]
    assert keys == sorted(keys)


def test_select_databases_names(spark, sf001):
    dbs = load_catalog(spark, sf001).databases
    all_names = [r.name for r in ops.select_databases(dbs).collect()]
    pick = all_names[0]
    listed = f"{pick.upper()} ,  {pick},nonexistent"
    got = [r.name for r in ops.select_databases(dbs, names=listed).collect()]
    assert got.count(pick) == all_names.count(pick)
    assert ops.select_databases(dbs, names="").count() == 0
    assert ops.select_databases(dbs, user_only=False).where(F.col("database_id") <= 4).count() > 0


def test_declare_types_respects_nullability_flag(spark, sf001):
    inv = ops.column_inventory(load_catalog(spark, sf001))
    strict = ops.declare_types(inv, force_nullable=False)
    row = strict.where("ColumnName = 'journal_id'").first()
    assert row.DDLDataType == "bigint NOT NULL"
    text = {r.ColumnName: r.DDLDataType for r in strict.join(inv.select("ServerName", "DatabaseId", "ObjectId", "ObjectName"), ["ServerName", "DatabaseId", "ObjectId"]).where("ObjectName = 'journal_lines'").collect()}
    assert text["counterparty"] == "nvarchar(50) NULL"
    assert text["cost_center"] == "nchar(10) NULL"
    assert text["memo"] == "nvarchar(MAX) NULL"
    assert text["attachment_hash"] == "varbinary NULL"
    assert text["posted_at"] == "datetime2(3) NULL"


def test_manifest_affixes(spark, sf001):
    inv = ops.column_inventory_with_type(load_catalog(spark, sf001))
    m = ops.load_manifest(inv, key_prefix="PK", key_suffix="x").where("ObjectName = 'journal_lines'").first()
    assert m.key_name == "PK_gl_journal_lines_x"
    assert m.stage_key_name == "PK_Stage_gl_journal_lines_x"
    assert m.key_columns == ["journal_id", "line_no"]
    assert m.stage_table == "Stage.gl_journal_lines"
