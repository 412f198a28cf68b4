"""Restarts, missing types and odd values in the warehouse jobs."""

import datetime as dt

from pyspark.sql import functions as F

from loadwright.functions.names import like
from loadwright.operators import approx, contracts
from loadwright.operators.replicate import replicate_tables
from loadwright.plans import monitoring
from loadwright.plans.loads import new_warehouse
from loadwright.sources import load_catalog, read_table
from loadwright.streaming.status import stream_run_status
from tests.oracle import rows_of


def test_a_new_checkpoint_over_an_old_table_reports_the_new_runs(spark, sf001, sf0001, tmp_path):
    wh = new_warehouse(spark)
    folders = {}
    for name, tables in (("old", sf0001), ("new", sf001)):
        folders[name] = f"{tmp_path}/{name}"
        read_table(spark, tables, "executions").write.parquet(folders[name])
    stream_run_status(spark, folders["old"], wh, f"{tmp_path}/checkpoint-old")
    report = stream_run_status(spark, folders["new"], wh, f"{tmp_path}/checkpoint-new")
    assert sorted(rows_of(report)) == sorted(rows_of(monitoring.run_status_report(spark, sf001)))


def test_a_table_with_a_lost_type_fails_by_name(spark, sf001):
    catalog = load_catalog(spark, sf001)
    keys = ["server_name", "database_id"]
    lost = catalog.columns.join(catalog.types, [*keys, "user_type_id"], "left_anti").join(catalog.objects.where("trim(type) = 'U'").select(*keys, "object_id", "schema_id", F.col("name").alias("t")), [*keys, "object_id"])
    row = lost.join(catalog.schemas.select(*keys, "schema_id", F.col("name").alias("s")), [*keys, "schema_id"]).join(catalog.databases.select(*keys, F.col("name").alias("d")), keys).orderBy("server_name", "d", "s", "t").first()
    ref, wh = (row.server_name, row.d, row.s, row.t), new_warehouse(spark)
    source = spark.createDataFrame([("1",)], f"`{row['name']}` string")
    result = {r.layer: r.status for r in replicate_tables(catalog, {ref: source}, wh, load_time=dt.datetime(2026, 12, 31)).collect()}
    assert result == {"stage": "failed", "target": "skipped"}
    assert row["name"] in contracts.table_specs(catalog, [ref])[ref].column_names


def test_a_sample_does_not_depend_on_how_files_are_split(spark, sf001):
    def sample():
        return sorted(map(repr, approx.sample_source_preview(read_table(spark, sf001, "journal_lines"), 0.05).collect()))

    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    first = sample()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert sample() == first and first
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_reversed_ranges_and_tinyint_bounds(spark):
    names = spark.createDataFrame([("a",), ("b",), ("x",)], "n string")
    assert names.where(like("n", "[b-a]")).count() == 0
    assert [r.n for r in names.where(like("n", "[b-ax]")).collect()] == ["x"]
    spec = contracts.ColumnSpec("n", "tinyint")
    value, fits = contracts.conform_column(F.col("n"), spec)
    rows = spark.createDataFrame([(0,), (255,), (256,), (-5,), (None,)], "n int").select(value.alias("v"), fits.alias("f")).collect()
    assert [(r.v, r.f) for r in rows] == [(0, True), (255, True), (None, False), (None, False), (None, True)]
