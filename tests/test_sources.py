import uuid

from loadwright.sources import read_source
from loadwright.sources.tables import JdbcSource, Split
from tests.oracle import rows_of


def test_jdbc_split_read_returns_every_row(spark, sf001):
    customer = spark.read.parquet(f"{sf001}/customer.parquet")
    # An in-memory Derby database inside this process; it opens no port.
    url = f"jdbc:derby:memory:src{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    customer.write.jdbc(url, "customer", properties=props)
    source = JdbcSource(url.replace(";create=true", ""), "customer", props)
    low, high = customer.agg({"c_custkey": "min"}).first()[0], customer.agg({"c_custkey": "max"}).first()[0]
    # Narrow bounds: rows outside them must still be read.
    split = read_source(spark, source, split=Split("c_custkey", low + 10, high - 10, 4))
    assert split.rdd.getNumPartitions() == 4
    whole = read_source(spark, source)
    assert sorted(rows_of(split)) == sorted(rows_of(customer)) == sorted(rows_of(whole))
    picked = read_source(spark, source, columns=["c_name", "c_custkey"])
    assert picked.columns == ["c_name", "c_custkey"]


def test_file_source_reads_named_columns_unfiltered(spark, sf001):
    path = f"{sf001}/journal_lines.parquet"
    df = read_source(spark, path, columns=["journal_id", "memo"])
    assert df.columns == ["journal_id", "memo"]
    assert df.count() == spark.read.parquet(path).count()


def test_catalog_snapshots_append_every_row(spark, sf001, sf0001):
    from loadwright.operators.catalog import tagged_objects
    from loadwright.sources import load_catalog, load_catalogs, union_snapshots

    one, two = load_catalog(spark, sf001), load_catalog(spark, sf0001)
    both = load_catalogs(spark, [sf001, sf0001])
    unioned = union_snapshots([one, two])
    for rel in ("databases", "objects", "columns", "index_columns"):
        expected = getattr(one, rel).count() + getattr(two, rel).count()
        assert getattr(both, rel).count() == expected == getattr(unioned, rel).count()
    assert tagged_objects(both).count() == one.objects.count() + two.objects.count()


def test_catalog_over_jdbc_matches_snapshot(spark, sf001):
    from pyspark.sql import functions as F

    from loadwright.operators.catalog import column_inventory
    from loadwright.sources import load_catalog
    from loadwright.sources.catalog import CATALOG_RELATIONS, snapshot_catalog_jdbc

    snap = load_catalog(spark, sf001)
    server = "ERPSQL01"
    # An in-memory Derby database stands in for the server: one table per
    # relation and database, filled from the snapshot.
    url = f"jdbc:derby:memory:cat{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    dbs = [(r.database_id, f"DB{r.database_id}") for r in
           snap.databases.where(F.col("server_name") == server).select("database_id").collect()]
    snap.databases.where(F.col("server_name") == server).drop("server_name").write.jdbc(url, "DATABASES", properties=props)
    for rel in CATALOG_RELATIONS:
        if rel == "databases":
            continue
        for db_id, name in dbs:
            rows = getattr(snap, rel).where((F.col("server_name") == server) & (F.col("database_id") == db_id))
            rows.drop("server_name", "database_id").write.jdbc(url, f"{name}_{rel.upper()}", properties=props)
    queries = {rel: ("SELECT * FROM DATABASES" if rel == "databases" else f"SELECT * FROM {{db}}_{rel.upper()}")
               for rel in CATALOG_RELATIONS}
    read_url = url.replace(";create=true", "")
    catalog = snapshot_catalog_jdbc(spark, read_url, server, dbs, props, queries)
    expected = column_inventory(snap).where(F.col("ServerName") == server)
    got = column_inventory(catalog)
    assert sorted(rows_of(got)) == sorted(rows_of(expected))
