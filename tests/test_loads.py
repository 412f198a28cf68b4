import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from loadwright.operators import clean, contracts, loads
from loadwright.plans import catalog as catalog_jobs
from loadwright.plans import loads as jobs
from tests.oracle import assert_matches, duck, rows_of

CASES = [
    (jobs.business_columns, jobs.BUSINESS_COLUMNS_SQL),
    (jobs.stamp_audit, jobs.STAMP_AUDIT_SQL),
    (jobs.conform_types, jobs.CONFORM_TYPES_SQL),
    (jobs.null_violations, jobs.NULL_VIOLATIONS_SQL),
    (jobs.key_violations, jobs.KEY_VIOLATIONS_SQL),
    (jobs.null_profile, jobs.NULL_PROFILE_SQL),
    (jobs.load_validation_report, jobs.LOAD_VALIDATION_REPORT_SQL),
    (jobs.read_source, jobs.READ_SOURCE_SQL),
    (jobs.full_load, jobs.FULL_LOAD_SQL),
    (jobs.publish_load, jobs.PUBLISH_LOAD_SQL),
    (jobs.checked_load, jobs.CHECKED_LOAD_SQL),
    (jobs.stage_load, jobs.STAGE_LOAD_SQL),
    (jobs.replicate_tables, jobs.REPLICATE_TABLES_SQL),
    (jobs.preview_load, jobs.PREVIEW_LOAD_SQL),
    (jobs.quarantine_load, jobs.QUARANTINE_LOAD_SQL),
    (jobs.load_reconciliation, jobs.LOAD_RECONCILIATION_SQL),
    (jobs.source_target_diff, jobs.SOURCE_TARGET_DIFF_SQL),
    (jobs.trim_columns, jobs.TRIM_COLUMNS_SQL),
    (jobs.padded_value_report, jobs.PADDED_VALUE_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_matches(job(spark, tables), tables, sql)


def test_write_keyed_order_and_files(spark, sf001):
    out = jobs.write_keyed(spark, sf001)
    assert_matches(out, sf001, jobs.WRITE_KEYED_SQL, ordered=True)
    ranges = (
        out.select(F.input_file_name().alias("f"), "journal_id")
        .groupBy("f").agg(F.min("journal_id").alias("lo"), F.max("journal_id").alias("hi"))
        .orderBy("lo").collect()
    )
    for a, b in zip(ranges, ranges[1:]):
        assert a.hi <= b.lo


@pytest.fixture()
def wh(spark, tmp_path):
    return loads.Warehouse(spark, str(tmp_path / "wh"), database_prefix=f"t{uuid.uuid4().hex[:6]}_")


@pytest.fixture(scope="module")
def orders(spark, sf001):
    return spark.read.parquet(f"{sf001}/orders.parquet")


def _spec(df, key):
    types = {"bigint": "bigint", "int": "int", "double": "float", "string": "nvarchar", "timestamp_ntz": "datetime2",
             "date": "date", "boolean": "bit"}
    assert all(k in df.columns for k in key)
    cols = []
    for f in df.schema.fields:
        t = types[f.dataType.simpleString()]
        cols.append(contracts.ColumnSpec(f.name, t, -1 if t == "nvarchar" else 8, 0, 6 if t == "datetime2" else 0,
                                         True, key.index(f.name) + 1 if f.name in key else None))
    return contracts.TableSpec("sales", "orders", tuple(cols))


LOAD_TIME = dt.datetime(2024, 1, 2, 3, 4, 5, 678912)


def test_clean_load_then_reload_keeps_only_new_rows(spark, wh, orders):
    spec = _spec(orders, ["o_orderkey"])
    first = loads.stage_load(orders, spec, wh, LOAD_TIME)
    assert first.status == "loaded" and first.row_count == orders.count()
    staged = wh.read("Stage", "sales_orders")
    assert staged.select("CreateETLDate", "CreateETLKey").distinct().collect() == [
        (dt.datetime(2024, 1, 2, 3, 4, 5, 678000), 20240102)
    ]
    even = orders.where(F.col("o_orderkey") % 2 == 0)
    loads.stage_load(even, spec, wh, LOAD_TIME + dt.timedelta(days=1))
    assert wh.read("Stage", "sales_orders").where(F.col("o_orderkey") % 2 == 1).count() == 0
    assert wh.read("Stage", "sales_orders").count() == even.count()


def test_failed_loads_keep_previous_rows(spark, wh, orders):
    spec = _spec(orders, ["o_orderkey"])
    loads.stage_load(orders, spec, wh, LOAD_TIME)
    before = orders.count()
    null_key = orders.withColumn("o_orderkey", F.when(F.col("o_orderkey") % 100 != 0, F.col("o_orderkey")))
    repeated = orders.unionByName(orders.limit(3))
    exploding = orders.withColumn(
        "o_custkey", F.when(F.col("o_orderkey") == 7, F.raise_error(F.lit("made-up failure"))).otherwise(F.col("o_custkey"))
    )
    for i, bad in enumerate([null_key, repeated, exploding]):
        with pytest.raises(loads.LoadFailed) as err:
            loads.stage_load(bad, spec, wh, LOAD_TIME + dt.timedelta(hours=i + 1))
        assert err.value.result.row_count == before
        assert wh.read("Stage", "sales_orders").count() == before


def test_empty_source_empties_target_keeping_schema(spark, wh, orders):
    loads.full_load(orders, wh, "sales", "orders")
    out = loads.full_load(orders.where("false"), wh, "sales", "orders")
    assert out.count() == 0 and out.schema == orders.schema


def test_full_load_maps_by_position(spark, wh, sf001):
    customer = spark.read.parquet(f"{sf001}/customer.parquet")
    loads.full_load(customer, wh, "crm", "customer")
    out = loads.full_load(customer, wh, "crm", "customer", ["c_name", "c_custkey"], ["c_mktsegment", "c_custkey"])
    row = out.orderBy("c_custkey").first()
    src = customer.orderBy("c_custkey").first()
    assert row.c_mktsegment == src.c_name and row.c_name is None


def test_publish_copies_audit_values(spark, wh, orders):
    spec = _spec(orders, ["o_orderkey"])
    loads.stage_load(orders, spec, wh, LOAD_TIME)
    stage = wh.read("Stage", "sales_orders")
    loads.publish_load(stage, wh, "sales", "orders", ["o_orderkey"])
    target = wh.read("sales", "orders")
    assert target.select("CreateETLKey").distinct().collect()[0][0] == 20240102
    assert sorted(rows_of(target)) == sorted(rows_of(stage))


def test_nullability_flag(spark, wh, sf001):
    customer = spark.read.parquet(f"{sf001}/customer.parquet").withColumn(
        "c_name", F.when(F.col("c_custkey") % 10 != 0, F.col("c_name"))
    )
    cols = (
        contracts.ColumnSpec("c_custkey", "bigint", 8, key_ordinal=1, nullable=False),
        contracts.ColumnSpec("c_name", "nvarchar", -1, nullable=False),
    )
    spec = contracts.TableSpec("crm", "customer", cols)
    assert loads.checked_load(customer, spec, wh).status == "loaded"
    with pytest.raises(loads.LoadFailed):
        loads.checked_load(customer, spec, wh, force_nullable=False)


def test_too_long_and_overflow_fail(spark, wh, sf001):
    customer = spark.read.parquet(f"{sf001}/customer.parquet")
    cols = (
        contracts.ColumnSpec("c_custkey", "bigint", 8, key_ordinal=1),
        contracts.ColumnSpec("c_name", "varchar", 5),
        contracts.ColumnSpec("c_acctbal", "decimal", 9, 4, 2),
    )
    with pytest.raises(loads.LoadFailed) as err:
        loads.checked_load(customer, contracts.TableSpec("crm", "customer", cols), wh)
    assert err.value.result.type_violations > 0


def test_trim_rules(spark):
    # Made-up values exercising every trimming rule.
    values = ["\t a b\r\n ", "a,\r\nb,\r\n", "a,,", "a ,", " a", "\t\t\t", "", None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, text string")
    plain = [r.text for r in clean.trim_columns(df).orderBy("id").collect()]
    comma = [r.text for r in clean.trim_columns(df, drop_trailing_comma=True).orderBy("id").collect()]
    assert plain == ["a b", "a,\r\nb,", "a,,", "a ,", " a", "", "", None]
    assert comma == ["a b", "a,\r\nb", "a,", "a ", " a", "", "", None]
    twice = clean.trim_columns(clean.trim_columns(df))
    assert rows_of(twice.orderBy("id")) == rows_of(clean.trim_columns(df).orderBy("id"))


def test_trim_restores_padded_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    pads = F.element_at(F.array(F.lit(""), F.lit("  "), F.lit("\t\t"), F.lit("\r\n")), (F.col("doc_id") % 4 + 1).cast("int"))
    padded = docs.withColumn("text", F.concat(pads, F.col("text"), pads))
    assert clean.trim_columns(padded).exceptAll(docs).count() == 0


def test_quarantine_layers_switch_together(spark, wh, sf001, monkeypatch):
    spec = jobs.journal_spec(spark, sf001)
    source = spark.read.parquet(f"{sf001}/journal_lines.parquet")
    loads.quarantine_load(source, spec, wh, LOAD_TIME)
    good_rows = jobs.QUARANTINE_LOAD_SQL.replace("WHERE reason IS NOT NULL", "WHERE reason IS NULL")
    _, good = duck(sf001, f"SELECT count(*) FROM ({good_rows})")
    assert wh.read("Stage", spec.stage_name).count() == good[0][0]
    assert wh.read("Stage", spec.stage_name).select("CreateETLKey").distinct().collect()[0][0] == 20240102
    coupled = wh.properties("Stage", spec.stage_name)
    half = source.where(F.col("journal_id") % 2 == 0)
    second = loads.quarantine_load(half, spec, wh, LOAD_TIME + dt.timedelta(days=1))
    assert wh.properties("Stage", spec.stage_name) == coupled
    assert second.where(F.col("journal_id") % 2 == 1).count() == 0
    assert wh.read("Stage", spec.stage_name).where(F.col("journal_id") % 2 == 1).count() == 0
    before = (wh.read("Stage", spec.stage_name).count(), second.count())
    real = loads.Warehouse.publish

    def failing(self, namespace, name, path, version, rows):
        raise RuntimeError("made-up catalog failure")

    monkeypatch.setattr(loads.Warehouse, "publish", failing)
    with pytest.raises(RuntimeError):
        loads.quarantine_load(source, spec, wh, LOAD_TIME + dt.timedelta(days=2))
    monkeypatch.setattr(loads.Warehouse, "publish", real)
    assert (wh.read("Stage", spec.stage_name).count(), wh.read("Quarantine", spec.stage_name).count()) == before


def test_alias_types_fall_back_to_their_base_type():
    col = contracts.ColumnSpec("amount", "dt_money", 9, 18, 2, base_type="decimal")
    assert col.kind == "decimal"
    assert col.spark_type().simpleString() == "decimal(18,2)"
    with pytest.raises(ValueError):
        contracts.ColumnSpec("x", "mystery").spark_type()


def test_table_without_key_loads_without_key_check(spark, wh, orders):
    spec = _spec(orders, [])
    doubled = orders.unionByName(orders)
    result = loads.stage_load(doubled, spec, wh, LOAD_TIME)
    assert result.status == "loaded" and result.row_count == 2 * orders.count()


def test_composite_key_loads_and_duplicates_fail(spark, wh, sf001):
    conversations = spark.read.parquet(f"{sf001}/conversations.parquet")
    spec = _spec(conversations, ["conv_id", "turn"])
    assert loads.stage_load(conversations, spec, wh, LOAD_TIME).status == "loaded"
    lineitem = spark.read.parquet(f"{sf001}/lineitem.parquet").select("l_orderkey", "l_linenumber", "l_quantity")
    with pytest.raises(loads.LoadFailed):
        loads.checked_load(lineitem, _spec(lineitem, ["l_orderkey", "l_linenumber"]), wh)


def test_known_duplicate_key_counts(spark, sf001):
    lineitem = spark.read.parquet(f"{sf001}/lineitem.parquet")
    assert contracts.key_violations(lineitem, ["l_orderkey", "l_linenumber"]).count() == 11785
    orders = spark.read.parquet(f"{sf001}/orders.parquet")
    assert contracts.key_violations(orders, ["o_orderkey"]).count() == 0


def test_replicate_refuses_stage_name_collisions(spark, wh, sf001):
    from loadwright.operators.replicate import replicate_tables
    from loadwright.sources import load_catalog

    source = spark.read.parquet(f"{sf001}/journal_lines.parquet")
    refs = {("s", "d", "a_b", "c"): source, ("s", "d", "a", "b_c"): source}
    with pytest.raises(ValueError, match="share the stage table"):
        replicate_tables(load_catalog(spark, sf001), refs, wh, load_time=LOAD_TIME)


def test_replicate_loads_several_tables_at_once(spark, wh, sf001):
    from loadwright.operators.contracts import table_specs
    from loadwright.operators.replicate import replicate_tables
    from loadwright.sources import load_catalog

    catalog = load_catalog(spark, sf001)
    ledger = ("ERPSQL01", "Finance", "gl", "journal_lines")
    other_row = (
        catalog_jobs.load_manifest(spark, sf001)
        .where("size(key_columns) > 0 AND ObjectName <> 'journal_lines'")
        .join(catalog.databases.selectExpr("server_name AS ServerName", "database_id AS DatabaseId", "name AS DbName"),
              ["ServerName", "DatabaseId"])
        .orderBy("ServerName", "DatabaseId", "ObjectId").first()
    )
    other = (other_row.ServerName, other_row.DbName, other_row.SchemaName, other_row.ObjectName)
    specs = table_specs(catalog, [ledger, other])
    assert specs[ledger].key == ["journal_id", "line_no"]
    empty = spark.createDataFrame([], ", ".join(f"`{c.name}` string" for c in specs[other].columns))
    clean_rows = spark.read.parquet(f"{sf001}/journal_lines_target.parquet")
    out = replicate_tables(catalog, {ledger: clean_rows, other: empty}, wh, load_time=LOAD_TIME, parallel_tables=2)
    rows = {(r.table_name, r.layer): (r.status, r.row_count) for r in out.collect()}
    assert rows[("gl.journal_lines", "target")] == ("loaded", clean_rows.count())
    assert rows[(f"{other[2]}.{other[3]}", "target")] == ("loaded", 0)
    assert len(rows) == 4


def test_empty_tables_keep_every_column_type(spark, wh):
    from pyspark.sql import types as T

    schema = T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("at", T.TimestampNTZType()),
        T.StructField("hash", T.BinaryType()),
        T.StructField("flags", T.ArrayType(T.StringType())),
        T.StructField("odd name", T.StructType([T.StructField("x", T.IntegerType())])),
    ])
    assert wh.ensure_table("t", "empty", schema)
    assert not wh.ensure_table("t", "empty", schema)
    table = wh.read("t", "empty")
    assert [(f.name, f.dataType) for f in table.schema.fields] == [(f.name, f.dataType) for f in schema.fields]
    assert table.count() == 0 and wh.row_count("t", "empty") == 0


def test_write_keyed_puts_null_keys_first(spark, tmp_path):
    # Made-up rows with NULL key parts and a repeated key.
    rows = [(2, 1, "b"), (None, 5, "n1"), (1, None, "n2"), (1, 2, "a"), (1, 2, "a"), (None, None, "n3")]
    df = spark.createDataFrame(rows, "k1 long, k2 int, v string")
    out = loads.write_keyed(df, str(tmp_path / "keyed"), ["k1", "k2"]).collect()
    assert [(r.k1, r.k2) for r in out] == [(None, None), (None, 5), (1, None), (1, 2), (1, 2), (2, 1)]


def test_rows_with_null_keys_are_written_by_many_tasks(spark, wh, tmp_path):
    import pyarrow.parquet as pq

    source = spark.range(8000).select(F.when(F.col("id") % 2 == 0, F.col("id")).alias("k"), F.col("id").alias("v"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        result = loads.stage_load(source, _spec(source, ["k"]), wh, dt.datetime(2024, 1, 1), raise_on_failure=False)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert (result.status, result.key_violations) == ("failed", 4000)
    sizes = [pq.read_metadata(f).num_rows for f in (tmp_path / "wh").rglob("*.parquet")]
    assert sum(sizes) == 8000 and max(sizes) < 3000


def test_row_digest_tells_nulls_and_places_apart(spark):
    rows = [(None, "a"), ("a", None), ("", "a"), ("a", "a"), ('a","a', ""), (None, None), ("null", None)]
    df = spark.createDataFrame(rows + rows, "x string, y string")
    assert df.select(contracts.row_digest(df)).distinct().count() == len(rows)


def test_a_busy_key_is_written_by_many_tasks(spark, tmp_path):
    # Made-up rows, a third of them under one key.
    rows = spark.range(30_000).selectExpr("IF(id % 3 = 0, 7, id + 100) AS k", "repeat(cast(id AS string), 20) AS note", "map('a', id) AS `m.x`", "id AS `a.b`")
    spec = contracts.TableSpec("dbo", "busy", (contracts.ColumnSpec("k", "bigint", key_ordinal=1), contracts.ColumnSpec("note", "varchar", -1)))
    wh = loads.Warehouse(spark, f"{tmp_path}/wh", f"b{uuid.uuid4().hex[:6]}_")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    result = loads.stage_load(rows, spec, wh, dt.datetime(2026, 1, 1), raise_on_failure=False)
    loads.write_keyed(rows, f"{tmp_path}/keyed", ["a.b"])
    loads.write_keyed(rows, f"{tmp_path}/busy", ["k"])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert (result.status, result.key_violations) == ("failed", 10_000)
    for path in (wh.written[0][2], f"{tmp_path}/busy"):
        files = spark.read.parquet(path).where("k = 7").select(F.input_file_name()).distinct().count()
        assert files > 1
    keyed = spark.read.parquet(f"{tmp_path}/keyed")
    assert keyed.count() == 30_000 and keyed.columns == rows.columns


def test_columns_with_dots_and_maps_are_loaded(spark, tmp_path):
    rows = spark.createDataFrame([(1, "x", {"p": 1}), (2, None, {})], "`a.b` int, `c``d` string, m map<string,int>")
    wh = loads.Warehouse(spark, f"{tmp_path}/wh", f"d{uuid.uuid4().hex[:6]}_")
    result = loads.publish_load(rows, wh, "dbo", "dots", ["a.b"])
    assert (result.status, result.row_count) == ("loaded", 2)
    spec = contracts.TableSpec("dbo", "dots2", (contracts.ColumnSpec("a.b", "int", key_ordinal=1), contracts.ColumnSpec("c`d", "varchar", 3)))
    assert loads.stage_load(rows, spec, wh, dt.datetime(2026, 1, 1)).status == "loaded"
    assert [tuple(r)[:2] for r in wh.read("Stage", "dbo_dots2").orderBy("`a.b`").collect()] == [(1, "x"), (2, None)]
