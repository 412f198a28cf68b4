import datetime as dt
import glob
import re
import uuid
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import DataFrameWriter

from loadwright.operators import nightly
from loadwright.operators.loads import Warehouse
from loadwright.plans import loads as jobs
from loadwright.sources.catalog import Catalog

NIGHT = dt.datetime(2026, 12, 31, 1, 2, 3)
RANGES = {"bigint": 63, "int": 31, "smallint": 15}


def takes(value, kind, length, precision, scale):
    """Whether a column takes a text, in exact Python numbers."""
    if value is None:
        return True
    if kind in ("char", "varchar", "nchar", "nvarchar"):
        return length < 0 or len(value) <= (length // 2 if kind[0] == "n" else length)
    if kind not in (*RANGES, "tinyint", "decimal", "numeric"):
        return True
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value, re.ASCII):
        return False
    number = Decimal(value)
    if kind in ("decimal", "numeric"):
        return abs(number) < Decimal(10) ** (precision - scale) and number * 10**scale == int(number * 10**scale)
    low, high = (0, 255) if kind == "tinyint" else (-(2 ** RANGES[kind]), 2 ** RANGES[kind] - 1)
    return number == int(number) and low <= number <= high


def expected_reasons(folder):
    """Outcome of every extracted table, worked out row by row."""
    con = duckdb.connect()
    for path in glob.glob(f"{folder}/*.parquet"):
        con.execute(f"CREATE VIEW {path.rsplit('/', 1)[1][:-8]} AS FROM '{path}'")
    columns, found = {}, {}
    for *table, name, kind, length, precision, scale, ordinal in con.execute("""
        SELECT c.server_name, c.database_id, c.object_id, c.name, lower(t.name), c.max_length, c.precision, c.scale,
               (SELECT max(x.key_ordinal) FROM catalog_index_columns x JOIN catalog_indexes i USING (server_name, database_id, object_id, index_id)
                WHERE i.is_primary_key AND (x.server_name, x.database_id, x.object_id, x.column_id) = (c.server_name, c.database_id, c.object_id, c.column_id))
        FROM catalog_columns c JOIN catalog_databases USING (server_name, database_id)
        JOIN catalog_objects o USING (server_name, database_id, object_id) JOIN catalog_schemas USING (server_name, database_id, schema_id)
        LEFT JOIN catalog_types t ON (t.server_name, t.database_id, t.user_type_id) = (c.server_name, c.database_id, c.user_type_id)
        ORDER BY c.column_id""").fetchall():
        columns.setdefault(tuple(table), []).append((name, kind, length, precision, scale, ordinal))
    for *table, rows in con.execute("SELECT server_name, database_id, object_id, list(fields) FROM table_extracts GROUP BY ALL").fetchall():
        declared = columns.get(tuple(table), [])
        keyed = [i for i, c in enumerate(declared) if c[5] is not None]

        def key_value(row, i):
            kind = declared[i][1]
            return row[i].rstrip(" ") if kind in ("char", "nchar") else Decimal(row[i]) if kind in (*RANGES, "tinyint", "decimal", "numeric") else row[i]

        if not declared:
            reason = "unknown table"
        elif any(c[1] is None for c in declared):
            reason = "unknown type"
        elif any(len(r) != len(declared) for r in rows):
            reason = "field count"
        elif not all(takes(v, *c[1:5]) for r in rows for v, c in zip(r, declared)):
            reason = "type"
        elif any(r[i] is None for r in rows for i in keyed):
            reason = "null key"
        elif keyed and len({tuple(key_value(r, i) for i in keyed) for r in rows}) < len(rows):
            reason = "duplicate key"
        else:
            reason = None
        found[tuple(table)] = (len(rows), "failed" if reason else "loaded", reason, 0 if reason else len(rows))
    return found


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1", "odd"])
def test_outcomes_equal_a_check_row_by_row(spark, sf001, size):
    folder = sf001.replace("sf0.01", size)
    got = jobs.nightly_load(spark, folder).collect()
    assert {tuple(r[:3]): (r.source_rows, r.status, r.reason, r.target_rows) for r in got} == expected_reasons(folder)
    assert all((r.detail is None) == (r.reason is None) for r in got)


def made_up_catalog(spark):
    """Tables 1 to 8 with columns a] (key), b, c; table 7 has a column of a lost type, table 8 no key."""
    at = "server_name string, database_id int"
    rows = range(1, 9)
    return Catalog(
        databases=spark.createDataFrame([("s-1", 5, "My]db")], f"{at}, name string"),
        schemas=spark.createDataFrame([("s-1", 5, 1, "dbo")], f"{at}, schema_id int, name string"),
        objects=spark.createDataFrame([("s-1", 5, t, 1, f"T {t}") for t in rows], f"{at}, object_id long, schema_id int, name string"),
        types=spark.createDataFrame([("s-1", 5, 1, "Decimal"), ("s-1", 5, 2, "nchar"), ("s-1", 5, 3, "date"), ("s-1", 5, 4, "tinyint")], f"{at}, user_type_id int, name string"),
        columns=spark.createDataFrame(
            [("s-1", 5, t, *c) for t in rows for c in ((2, "a]", 1, 9, 5, 2), (4, "b", 2, 6, 0, 0), (5, "c", 9 if t == 7 else 4, 3, 0, 0))],
            f"{at}, object_id long, column_id int, name string, user_type_id int, max_length int, precision int, scale int",
        ),
        indexes=spark.createDataFrame([("s-1", 5, t, 1, t != 8) for t in rows], f"{at}, object_id long, index_id int, is_primary_key boolean"),
        index_columns=spark.createDataFrame([("s-1", 5, t, 1, 2, 1) for t in rows], f"{at}, object_id long, index_id int, column_id int, key_ordinal int"),
    )


EXTRACTS = {  # made-up rows, most with one fault
    1: [["1.5", "x", "255.0"], ["-0.50", None, None], ["001", "é  ", "000"]],
    2: [["1.5", "x"]],
    3: [["1.555", "x", "1"]],
    4: [[None, "x", "1"]],
    5: [["1", "x", "1"], ["1.00", "y", "1"]],
    6: [["0", "x", "1"], ["-0.0", "four", "1"]],
    7: [["0", "x", "1"]],
    8: [["1", None, "1"], ["1", None, "1"]],
    99: [["1"]],
}


def nightly_rows(spark, extracts):
    return spark.createDataFrame([("s-1", 5, t, row) for t, rows in extracts.items() for row in rows], "server_name string, database_id int, object_id long, fields array<string>")


def test_every_reason_and_what_is_stored(spark, tmp_path):
    wh, catalog = Warehouse(spark, f"{tmp_path}/wh", f"n{uuid.uuid4().hex[:6]}_"), made_up_catalog(spark)
    found = {r.object_id: r for r in nightly.nightly_load(catalog, nightly_rows(spark, EXTRACTS), wh, NIGHT).collect()}
    assert {t: (r.reason, r.target_rows) for t, r in found.items()} == {
        1: (None, 3), 2: ("field count", 0), 3: ("type", 0), 4: ("null key", 0), 5: ("duplicate key", 0), 6: ("type", 0), 7: ("unknown type", 0), 8: (None, 2), 99: ("unknown table", 0),
    }
    assert found[1].source_name == "[s-1].[My]]db].[dbo].[T 1]" and found[99].source_name is None

    layout = nightly.table_layouts(catalog, nightly_rows(spark, {1: [[]]}).select(*nightly.TABLE)).first()
    spec = nightly.table_spec(layout)
    target, stage = wh.read(spec.schema, spec.name), wh.read("Stage", spec.stage_name)
    assert [t for _, t in target.dtypes] == ["decimal(5,2)", "string", "smallint", "timestamp_ntz", "bigint"]
    assert sorted(tuple(r)[:3] for r in target.collect()) == [(Decimal("-0.50"), None, None), (Decimal("1.00"), "é  ", 0), (Decimal("1.50"), "x  ", 255)]
    assert sorted(map(str, target.collect())) == sorted(map(str, stage.collect()))

    # The next night table 1 has a bad row and table 8 a new one: 1 keeps its rows, and only current copies are left.
    later = nightly.nightly_load(catalog, nightly_rows(spark, {1: [["x", "x", "1"]], 8: [["7", "z", "1"]]}), wh, NIGHT + dt.timedelta(1))
    assert {r.object_id: r.status for r in later.collect()} == {1: "failed", 8: "loaded"}
    assert wh.read(spec.schema, spec.name).count() == 3
    assert len(glob.glob(f"{tmp_path}/wh/*/*/*")) == 4

    # A rerun of that night changes nothing.
    before = sorted(glob.glob(f"{tmp_path}/wh/*/*/*"))
    again = nightly.nightly_load(catalog, nightly_rows(spark, {8: [["7", "z", "1"]]}), wh, NIGHT + dt.timedelta(1))
    assert [(r.status, r.target_rows) for r in again.collect()] == [("loaded", 1)] and sorted(glob.glob(f"{tmp_path}/wh/*/*/*")) == before


def spec_of(spark, catalog, table):
    return nightly.table_spec(nightly.table_layouts(catalog, nightly_rows(spark, {table: [[]]}).select(*nightly.TABLE)).first())


def test_tables_are_written_together_in_key_order(spark, tmp_path, monkeypatch):
    """Made-up rows. More tables take no more writes, and a table that can't be written holds up no other."""
    writes, parquet, write_tables = [], DataFrameWriter.parquet, nightly._write_tables
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path, *args, **kwargs: writes.append(path) or parquet(self, path, *args, **kwargs))
    catalog, counts = made_up_catalog(spark), []
    rows = [["10", "x", "1"], ["-2.5", "y", "2"], ["9.75", None, None], ["-20", "z", "3"]]
    for tables in ([1], [1, 2, 3, 4, 5]):
        wh = Warehouse(spark, f"{tmp_path}/wh{len(tables)}", f"n{uuid.uuid4().hex[:6]}_")
        writes.clear()
        found = nightly.nightly_load(catalog, nightly_rows(spark, {t: rows for t in tables}), wh, NIGHT).collect()
        assert [r.target_rows for r in found] == [4] * len(tables)
        counts.append(len(writes))
    assert counts[0] == counts[1]
    for t in tables:
        stored = wh.read(spec_of(spark, catalog, t).schema, spec_of(spark, catalog, t).name)
        assert [r[0] for r in stored.collect()] == [Decimal("-20.00"), Decimal("-2.50"), Decimal("9.75"), Decimal("10.00")]

    def failing(rows, path, loads):
        if any(load.row.object_id == 3 for load in loads):
            raise OSError("made-up fault")
        write_tables(rows, path, loads)

    monkeypatch.setattr(nightly, "_write_tables", failing)
    later = nightly.nightly_load(catalog, nightly_rows(spark, {t: rows[:1] for t in tables}), wh, NIGHT + dt.timedelta(1)).collect()
    assert {r.object_id: (r.reason, r.target_rows) for r in later} == {t: ("load error", 0) if t == 3 else (None, 1) for t in tables}
    assert wh.read(spec_of(spark, catalog, 3).schema, spec_of(spark, catalog, 3).name).count() == 4


def test_a_target_keeps_its_own_columns(spark, tmp_path):
    wh, catalog = Warehouse(spark, f"{tmp_path}/wh", f"n{uuid.uuid4().hex[:6]}_"), made_up_catalog(spark)
    spec = spec_of(spark, catalog, 1)
    wh.publish_empty(spec.schema, spec.name, spark.createDataFrame([], "c long, `a]` decimal(9,3), other string").schema)
    found = nightly.nightly_load(catalog, nightly_rows(spark, {1: EXTRACTS[1], 8: EXTRACTS[8]}), wh, NIGHT).collect()
    assert {r.object_id: (r.status, r.target_rows) for r in found} == {1: ("loaded", 3), 8: ("loaded", 2)}
    assert sorted(map(tuple, wh.read(spec.schema, spec.name).collect()), key=lambda r: r[1]) == [(None, Decimal("-0.500"), None), (0, Decimal("1.000"), None), (255, Decimal("1.500"), None)]
