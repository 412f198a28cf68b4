import random

import numpy as np
import pytest

from loadwright.operators.ordered import exact_quantiles, running_total


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        # One group holds a third of the rows, a NULL group and small groups the rest.
        g = "hot" if i % 3 == 0 else (None if i % 17 == 0 else f"g{i % 11}")
        rows.append((g, i, float(rng.randint(0, 400)) / 4, rng.choice([-1, 1, 2])))
    return spark.createDataFrame(rows, "g string, t long, v double, d long").repartition(7)


def test_exact_quantiles_match_numpy(spark, skewed):
    qs = [0.0, 0.25, 0.5, 0.95, 1.0]
    got = {r.g: r for r in exact_quantiles(skewed, ["g"], "v", qs, [f"q{i}" for i in range(len(qs))]).collect()}
    rows = skewed.collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.g, []).append(r.v)
    assert set(got) == set(groups)
    for g, values in groups.items():
        assert got[g].n == len(values)
        for i, q in enumerate(qs):
            assert got[g][f"q{i}"] == pytest.approx(np.percentile(values, q * 100), abs=1e-9)


def test_running_total_matches_cumsum(spark, skewed):
    out = running_total(skewed, ["g"], "t", "d", "total").collect()
    expected = {}
    totals = {}
    for r in sorted(skewed.collect(), key=lambda r: r.t):
        totals[r.g] = totals.get(r.g, 0) + r.d
        expected[(r.g, r.t)] = totals[r.g]
    assert {(r.g, r.t): r.total for r in out} == expected


def test_rank_and_preceding_rows(spark, skewed):
    from loadwright.operators.ordered import preceding_rows, rank_in_group

    ranked = rank_in_group(skewed, ["g"], "t", "r")
    rows = skewed.collect()
    by_group = {}
    for r in sorted(rows, key=lambda r: r.t):
        by_group.setdefault(r.g, []).append(r.t)
    expected = {(g, t): i for g, ts in by_group.items() for i, t in enumerate(ts)}
    assert {(r.g, r.t): r.r for r in ranked.collect()} == expected
    prev = preceding_rows(ranked, ["g"], "r", 3, ["t"]).collect()
    got = sorted((r.g or "", r._self, r._back, r._prev_t) for r in prev)
    want = sorted(
        (g or "", i, j, ts[i - j]) for g, ts in by_group.items() for i in range(len(ts)) for j in (1, 2, 3) if i - j >= 0
    )
    assert got == want
