import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loadwright.llm import sharding


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (4, 2)])
def test_the_curve_visits_neighbouring_cells(spark, dimensions, bits):
    size = 1 << bits
    cells = spark.range(size ** dimensions).select(*[F.expr(f"cast(id div {size ** i} % {size} as int)").alias(f"c{i}") for i in range(dimensions)])
    rows = cells.withColumn("h", sharding.hilbert_index([F.col(f"c{i}") for i in range(dimensions)], bits)).orderBy("h").collect()
    assert [r.h for r in rows] == list(range(size ** dimensions))
    assert all(sum(abs(a[i] - b[i]) for i in range(dimensions)) == 1 for a, b in zip(rows, rows[1:]))


def test_shards_are_even_and_gapless_and_keep_copies_together(spark, tmp_path):
    texts = [None, "", "é"] + ["copy"] * 60 + [f"text {i % 90}" for i in range(240)]
    rows = [(i, t, None if i % 11 == 0 else f"s{i % 5}", i % 37, "x") for i, t in enumerate(texts)]
    df = spark.createDataFrame([*rows, rows[-1]], "doc_id long, text string, source string, length int, shard string")
    out = sharding.assign_shards(df, 7, ["source", "length"]).collect()
    assert sorted(r.doc_id for r in out) == sorted([*range(303), 302])
    counts = Counter(r.shard for r in out)
    assert set(counts) == set(range(7)) and max(counts.values()) - min(counts.values()) <= 1
    assert sorted((r.shard, r.slot) for r in out) == [(s, i) for s in range(7) for i in range(counts[s])]
    assert all((r.size, r.text_crc32) == (len(t) + 16, zlib.crc32(t)) for r in out for t in [(texts[r.doc_id] or "").encode()])
    shards: dict = {}
    for r in out:
        shards.setdefault(texts[r.doc_id] or "", set()).add(r.shard)
    assert sum(len(s) - 1 for s in shards.values()) <= 6
    assert sharding.assign_shards(df.limit(0), 7, ["source", "length"]).count() == 0
    unique = df.dropDuplicates(["doc_id"]).drop("shard")
    sharding.write_shards(unique, sharding.assign_shards(unique, 7, ["source"]), f"{tmp_path}/shards")
    assert spark.read.parquet(f"{tmp_path}/shards").groupBy("shard").count().count() == 7
