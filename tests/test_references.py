import duckdb
from pyspark.sql import functions as F

from loadwright.operators import references
from loadwright.plans import catalog as jobs


def plain_references(tables):
    """References by comparing the values of every two columns; ``tables[name][column]`` are lists."""
    columns = {(t, c): values for t, found in tables.items() for c, values in found.items()}
    parents = {c: set(v) for c, v in columns.items() if v and None not in v and len(set(v)) == len(v)}
    found = set()
    for child, values in columns.items():
        present = [v for v in values if v is not None]
        kind = {type(v) for v in present}
        found |= {
            (*child, *parent, len(present), len(set(present)), len(set(present)) / len(keys))
            for parent, keys in parents.items() if present and parent != child and kind == {type(v) for v in keys} and keys.issuperset(present)
        }
    return found


def test_references_of_the_sales_tables_equal_comparing_all_columns(spark, sf0001):
    tables = {}
    for name in jobs.SALES_TABLES:
        data = duckdb.sql(f"FROM '{sf0001}/{name}.parquet'")
        tables[name] = {c: [r[i] for r in data.fetchall()] for i, (c, t) in enumerate(zip(data.columns, data.types)) if str(t) in ("BIGINT", "INTEGER", "SMALLINT", "VARCHAR")}
    found = {tuple(r) for r in jobs.discover_references(spark, sf0001).collect()}
    assert found == plain_references(tables)
    assert ("orders", "o_custkey", "customer", "c_custkey") in {f[:4] for f in found}


def test_planted_references_and_near_misses(spark):
    # Made-up tables: one value too many, numbers as text, another case, NULLs and repeated keys.
    keys = spark.createDataFrame([(1, "1", "a", 1), (2, "2", "b", 1), (3, "3", "c ", None)], "k long, t string, `s.x` string, u int")
    refs = spark.createDataFrame([(1, 4, "a", None, 1.5), (1, 1, "A", None, 2.5), (None, 2, "c", None, 3.5)], "good int, over int, s string, none string, d double")
    found = references.discover_references({"keys": keys, "refs": refs, "flags": spark.range(2).select((F.col("id") > 0).alias("f"))})
    assert {tuple(r) for r in found.collect()} == {("refs", "good", "keys", "k", 2, 1, 1 / 3), ("keys", "u", "keys", "k", 2, 1, 1 / 3), ("refs", "good", "refs", "over", 2, 1, 1 / 3), ("keys", "u", "refs", "over", 2, 1, 1 / 3)}
