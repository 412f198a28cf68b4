import datetime as dt
import random
import uuid

import pytest

from loadwright.operators import history
from loadwright.operators.contracts import ColumnSpec, TableSpec
from loadwright.operators.loads import QUARANTINE, Warehouse
from loadwright.plans import loads as jobs
from tests.oracle import assert_matches

SPEC = TableSpec("dbo", "t", (ColumnSpec("a", "int", key_ordinal=2), ColumnSpec("b", "varchar", 5, key_ordinal=1), ColumnSpec("note", "varchar", 3)))
SCHEMA = "a int, b string, note string"


@pytest.fixture
def wh(spark, tmp_path):
    return Warehouse(spark, f"{tmp_path}/wh", f"h{uuid.uuid4().hex[:6]}_")


def night(n):
    return dt.datetime(2026, 1, 1) + dt.timedelta(n, microseconds=1999)


def stored(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_history_matches_sql(spark, sf001, odd):
    for tables in (sf001, odd):
        assert_matches(jobs.history_load(spark, tables), tables, jobs.HISTORY_LOAD_SQL)


def test_many_nights_equal_a_history_kept_by_hand(spark, wh):
    rng, rows, want = random.Random(7), {}, []
    for n in range(5):
        for key in [(a, b) for a in range(6) for b in "xy"]:
            change = rng.random()
            if change < 0.3:
                rows.pop(key, None)
            elif change < 0.7:
                rows[key] = rng.choice([None, "u", "v", "V"])
        bad = {key for key in rows if rng.random() < 0.15}
        source = [(*key, "too long" if key in bad else note) for key, note in rows.items()]
        source += source[:3] + [(None, "x", "u"), (7, "x", "u"), (7, "x", "v")]
        time = night(n).replace(microsecond=1000)
        for version in want:
            key = tuple(version[:2])
            if version[4] is None and key not in bad and (key not in rows or rows[key] != version[2]):
                version[4] = time
        current = {tuple(v[:2]) for v in want if v[4] is None}
        want += [[*key, note, time, None] for key, note in rows.items() if key not in current and key not in bad]
        found = history.history_load(spark.createDataFrame(source, SCHEMA).repartition(3), SPEC, wh, night(n))
        assert stored(found) == sorted(map(tuple, want), key=str)
        reasons = {r.reason for r in wh.read(QUARANTINE, SPEC.stage_name).collect()}
        assert reasons >= {"null_key", "duplicate_key"}


def test_loading_the_same_rows_again_changes_nothing(spark, wh):
    source = spark.createDataFrame([(1, "x", "u"), (2, "x", None)], SCHEMA)
    first = stored(history.history_load(source, SPEC, wh, night(1)))
    assert stored(history.history_load(source, SPEC, wh, night(2))) == first
    assert stored(history.history_load(source.limit(0), SPEC, wh, night(2))) == first  # a rerun of a load that was published
    gone = stored(history.history_load(source.limit(0), SPEC, wh, night(3)))
    assert [r[4] for r in gone] == [night(3).replace(microsecond=1000)] * 2
    back = stored(history.history_load(source, SPEC, wh, night(4)))
    assert len(back) == 4 and sum(r[4] is None for r in back) == 2


def test_a_load_that_stops_before_publishing_leaves_the_history(spark, wh, monkeypatch):
    source = spark.createDataFrame([(1, "x", "u")], SCHEMA)
    first = stored(history.history_load(source, SPEC, wh, night(1)))
    monkeypatch.setattr(Warehouse, "publish", lambda *args: (_ for _ in ()).throw(OSError("stopped")))
    with pytest.raises(OSError):
        history.history_load(source.withColumn("note", source["b"]), SPEC, wh, night(2))
    monkeypatch.undo()
    assert stored(wh.read(history.HISTORY, SPEC.stage_name)) == first
    assert len(stored(history.history_load(source.withColumn("note", source["b"]), SPEC, wh, night(2)))) == 2
