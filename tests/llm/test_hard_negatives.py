import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadwright.llm import hard_negatives


def plain_negatives(rows, anchors, lowest=80, highest=100):
    """Hard negatives by scoring every anchor with every row, in Python numbers."""
    whole = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows]
    found = set()
    for i, label, v in whole:
        if i not in anchors:
            continue
        scored = sorted((-sum(map(int.__mul__, v, w)), j, other == label) for j, other, w in whole if j != i)
        for p, positive, _ in [s for s in scored if s[2]][:5]:
            fits = [(n, j) for n, j, same in scored if not same and -lowest * p <= -100 * n <= -highest * p]
            found |= {(i, positive, rank, j, -p, -n) for rank, (n, j) in enumerate(fits[:5], 1)}
    return found


def made_up_rows(seed, count, size, scale=0.2):
    """Made-up vectors around a few centers, with repeated ones, under labels that mostly follow the centers."""
    rng = random.Random(seed)
    centers = [[rng.gauss(0, scale) for _ in range(size)] for _ in range(6)]
    vectors = []
    for _ in range(count):
        c = rng.randrange(6)
        vectors.append((rng.choice(vectors) if vectors and rng.random() < 0.2 else (c, [float(np.float32(x + rng.gauss(0, scale))) for x in centers[c]])))
    return [(i, v, str(c if rng.random() < 0.8 else rng.randrange(9))) for i, (c, v) in zip(rng.sample(range(10**6), count), vectors)]


@pytest.mark.parametrize("seed,size,scale,cells", [(1, 8, 0.2, None), (2, 64, 0.1, (40, 7)), (3, 33, 40, (100, 100))])
def test_negatives_equal_scoring_all_pairs(spark, monkeypatch, seed, size, scale, cells):
    rows = made_up_rows(seed, 400, size, scale)
    anchors = {i for i, _, _ in rows if i % 9 == 0}
    if cells:
        monkeypatch.setattr(hard_negatives, "CELL_ROWS", cells[0])
        monkeypatch.setattr(hard_negatives, "CELL_ANCHORS", cells[1])
    odd = [(9, None, "1"), (18, [math.nan] * size, "1"), (27, [0.1] * size, None), (None, [0.1] * size, "1"), (36, [None] * size, "1"), (45, [0.1], "1")]
    df = spark.createDataFrame(rows + odd, "vec_id int, embedding array<float>, label string").withColumn("id", F.lit("x")).repartition(3)
    found = [tuple(r) for r in hard_negatives.mine_negatives(df, F.col("vec_id") % 9 == 0).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_negatives(rows, anchors)


def test_thresholds_are_lowered_until_windows_fill(monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 256)
    rng = np.random.default_rng(4)
    rows = {"id": np.arange(3000), "label": np.zeros(3000, int), "v": rng.integers(-99, 99, (3000, 20))}
    anchors = {"id": np.arange(5000, 5010), "label": np.ones(10, int), "v": rng.integers(-99, 99, (10, 20))}
    scores = anchors["v"] @ rows["v"].T
    high = np.stack([np.sort(scores)[:, -1], np.sort(scores)[:, -900], np.sort(scores)[:, 2]], axis=1)
    low = high - [[10**9, 5, 10**9]]
    found, searches = set(), 0
    for part in hard_negatives.fill_windows(rows, anchors | {"low": low, "high": high}, same=False, count=7):
        found |= set(zip(*(column.tolist() for column in part)))
        searches += 1
    want = set()
    for a in range(10):
        for w in range(3):
            best = sorted((-s, i) for i, s in enumerate(scores[a].tolist()) if low[a, w] <= s <= high[a, w])[:7]
            want |= {(5000 + a, w, i, -s) for s, i in best}
    assert found == want and searches > 1


def test_few_or_no_rows(spark):
    schema = "vec_id bigint, embedding array<double>, label int"
    assert hard_negatives.mine_negatives(spark.createDataFrame([], schema), F.col("vec_id") == 1).collect() == []
    rows = [(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [1.0, 0.0], 1), (3, [0.9, 0.0], 2), (4, [2.0, 0.0], 2)]
    found = hard_negatives.mine_negatives(spark.createDataFrame(rows, schema), F.col("vec_id") == 1).collect()
    assert [tuple(r) for r in found] == [(1, 2, 1, 3, 65536, 58880)]
