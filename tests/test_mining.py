import math
import statistics

from pyspark.sql import functions as F

from loadwright.operators import mining


def _auc(pairs):
    pos = [p for label, p in pairs if label == 1]
    neg = [p for label, p in pairs if label == 0]
    wins = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg)
    return wins / (len(pos) * len(neg))


def test_templates_merge_varying_tokens(spark):
    # Made-up log lines: two share a shape, one stands alone.
    rows = [(1, 1, "Loaded table alpha ok"), (2, 1, "Loaded table beta ok"), (3, 2, "Loaded 42 rows"),
            (4, 2, "Connection lost")]
    df = spark.createDataFrame(rows, "event_message_id long, operation_id long, message string")
    got = {r.event_message_id: r.template for r in mining.message_template_mining(df).collect()}
    assert got[1] == got[2] == "Loaded table <*> ok"
    assert got[4] == "Connection lost"


def test_column_clustering_joins_drifted_replicas(spark):
    from loadwright.sources.catalog import Catalog

    # A made-up catalog: t1 and t2 share five columns (t2 adds one), t3 is unrelated.
    cols = [(1, c) for c in "abcde"] + [(2, c) for c in "abcdef"] + [(3, c) for c in "xy"]
    columns = spark.createDataFrame(
        [("s", 5, obj, i, name, 56, True) for i, (obj, name) in enumerate(cols)],
        "server_name string, database_id int, object_id long, column_id int, name string, user_type_id int, is_nullable boolean",
    )
    types = spark.createDataFrame([("s", 5, 56, "int")], "server_name string, database_id int, user_type_id int, name string")
    objects = spark.createDataFrame(
        [("s", 5, o, 1, f"t{o}", "U ") for o in (1, 2, 3)],
        "server_name string, database_id int, object_id long, schema_id int, name string, type string",
    )
    schemas = spark.createDataFrame([("s", 5, 1, "dbo")], "server_name string, database_id int, schema_id int, name string")
    empty = spark.createDataFrame([], "server_name string, database_id int")
    catalog = Catalog(empty, schemas, types, objects, columns, empty, empty)
    got = {r.ObjectName: r for r in mining.catalog_column_clustering(catalog).collect()}
    assert got["t1"].cluster_id == got["t2"].cluster_id != got["t3"].cluster_id
    assert got["t1"].name_set != got["t2"].name_set
    assert got["t1"].drifted and not got["t3"].drifted


def test_all_tables_of_a_bucket_are_compared(spark, monkeypatch):
    columns = spark.createDataFrame([(c,) for c in "abcdefghijklmnop"], "name string")
    least, *rest = [r.name for r in columns.orderBy(F.xxhash64(F.lit(0), "name")).collect()]
    # With one hash, all tables that hold the first column share a bucket; the smallest id is like no other table.
    sets = [(1, [least, *rest[9:12]]), (2, [least, *rest[:4]]), (3, [least, *rest[:5]]), (4, [least, *rest[:6]]), (5, [least, *rest[12:]])]
    tables = spark.createDataFrame(sets, "tid long, names array<string>")
    for most in (1000, 2):
        monkeypatch.setattr(mining, "BUCKET_SETS", most)
        comps = mining._components(tables, mining._similar_links(tables, 0.8, 1, 1))
        assert {r.tid: r.component for r in comps.collect()} == {1: 1, 2: 2, 3: 2, 4: 2, 5: 5}


def test_only_similar_tables_share_buckets(spark):
    # Made-up pairs of column lists: with 16 of 20 columns in common they should be compared, with 8 of 20 hardly ever.
    for common, least, most in ((16, 0.98, 1.0), (8, 0.0, 0.06)):
        rows = [(pair, [f"{pair}_{c}" for c in [*range(common), *range(start, start + (20 - common) // 2)]]) for pair in range(1000) for start in (100, 200)]
        names = spark.createDataFrame(rows, "pair int, names array<string>")
        tables = names.select("pair", F.xxhash64("names").alias("tid"), "names")
        met = mining.band_buckets(tables).join(tables.select("tid", "pair"), "tid").groupBy("pair", "bucket").count().where("count > 1")
        assert least <= met.select("pair").distinct().count() / 1000 <= most
