import random
from itertools import combinations

import duckdb
import numpy as np
import pytest

from loadwright.operators import keys
from loadwright.plans import catalog as jobs


def plain_keys(rows, largest=3):
    """Minimal keys by trying every column set."""
    width = max(map(len, rows))
    rows = {(*row, *[None] * (width - len(row))) for row in map(tuple, rows)}
    found = []
    for size in range(1, largest + 1):
        for columns in combinations(range(width), size):
            values = [tuple(row[c] for c in columns) for row in rows]
            if not any(set(k) <= set(columns) for k in found) and not any(None in v for v in values) and len(set(values)) == len(rows):
                found.append(columns)
    return {",".join(str(c + 1) for c in k) for k in found} or {None}


def test_minimal_sets_equal_trying_all():
    rng = np.random.default_rng(3)
    for _ in range(150):
        agree = rng.random((rng.integers(0, 9), rng.integers(1, 8))) < 0.5
        columns, want = range(agree.shape[1]), []
        for size in (1, 2, 3):
            want += [list(c) for c in combinations(columns, size) if not agree[:, c].all(1).any() and not any(set(w) <= set(c) for w in want)]
        assert sorted(keys.minimal_sets(agree, 3)) == sorted(want)


@pytest.mark.parametrize("first_rows", [3, 200])
def test_keys_equal_trying_every_column_set(spark, monkeypatch, first_rows):
    monkeypatch.setattr(keys, "FIRST_ROWS", first_rows)
    rng = random.Random(9)
    tables = {t: [[rng.choice("abcdef"[:rng.choice([2, 6])]) + rng.choice(["", " "]) for _ in range(rng.choice([5, 6]) if t == 3 else 6)] for _ in range(40)] for t in range(6)}
    tables[4] = [[str(i % 7), str(i // 7), "x", None if i == 5 else str(i)] for i in range(45)] * 2
    tables[5] = [[None], ["a"]]
    tables[6], tables[7], tables[8] = [["a", "b"]], [[]], [["a"], ["a"], ["A"]]
    df = spark.createDataFrame([("s", 1, t, row) for t, rows in tables.items() for row in rows], "server_name string, database_id int, object_id long, fields array<string>")
    found = {}
    for r in keys.discover_keys(df).collect():
        assert r.column_count == (len(r.key_columns.split(",")) if r.key_columns else 0)
        found.setdefault(r.object_id, set()).add(r.key_columns)
    assert found == {t: plain_keys(rows) for t, rows in tables.items()}


def test_job_equals_trying_every_column_set(spark, sf001):
    tables = duckdb.sql(f"SELECT object_id, list(fields) FROM '{sf001}/table_extracts.parquet' GROUP BY ALL").fetchall()
    found = {}
    for r in jobs.discover_keys(spark, sf001).collect():
        found.setdefault(r.object_id, set()).add(r.key_columns)
    assert found == {t: plain_keys(rows) for t, rows in tables}


def test_rows_with_equal_values_meet_as_numbers(spark):
    from loadwright.operators.keys import value_groups

    # Made-up extracts: in the second column, two of three rows are equal.
    rows = spark.createDataFrame([("s", 1, 1, ["a", "x" * 1000]), ("s", 1, 1, ["b", "x" * 1000]), ("s", 1, 1, ["c", "y"])], "server_name string, database_id int, object_id long, fields array<string>")
    sets = spark.createDataFrame([("s", 1, 1, [0], 7), ("s", 1, 1, [1], 8)], "server_name string, database_id int, object_id long, key array<int>, set long")
    groups = value_groups(rows, sets)
    assert {kind for _, kind in groups.dtypes} == {"bigint"}
    assert sorted((r.set, r.rows, r.one == r.other) for r in groups.collect()) == [(7, 1, True), (7, 1, True), (7, 1, True), (8, 1, True), (8, 2, False)]
