import datetime as dt
import random

from loadwright.operators import diagnosis, drift
from loadwright.plans import catalog as jobs
from tests.oracle import assert_matches

T0 = dt.datetime(2026, 11, 1)
MESSAGES = (
    "event_message_id long, operation_id long, message_time timestamp_ntz, event_name string, message_source_name string, message string"
)


def test_passes_of_a_run_that_owns_most_of_the_log(spark):
    rng = random.Random(5)
    # A made-up log: one run has most events of a few steps, with equal times and copies.
    rows = []
    for i in range(3000):
        run = 1 if rng.random() < 0.8 else rng.randint(2, 5)
        time = T0 + dt.timedelta(seconds=rng.randint(0, 900))
        rows.append((i, run, time, rng.choice(["OnPreExecute", "onpostexecute  ", "OnPreExecute", "OnError", None]), rng.choice(["a", None]), None))
    df = spark.createDataFrame(rows + rng.sample(rows, 200), MESSAGES).repartition(6)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # many pieces even for these few rows
    found = diagnosis.step_passes(df).collect()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    want, groups = [], {}
    for i, run, time, event, step, _ in rows:
        if event and event != "OnError":
            groups.setdefault((run, step), []).append((time, i, event == "OnPreExecute"))
    for (run, step), events in groups.items():
        events.sort()
        for at, (time, _, starts) in enumerate(events):
            if starts:
                ended = at + 1 < len(events) and not events[at + 1][2]
                want.append((run, str(step), (events[at + 1][0] - time).seconds * 10**6 if ended else -1))
    assert sorted((r.operation_id, str(r.step), -1 if r.micros is None else r.micros) for r in found) == sorted(want)


def test_triage_takes_the_first_error_even_among_equal_times(spark):
    runs = [(i, "f", "p", name, 4) for i, name in ((1, "Load"), (2, "LOAD "), (3, "Other"), (4, "load"), (5, "load"))]
    runs = spark.createDataFrame(runs, "execution_id long, folder_name string, project_name string, package_name string, status int")
    logged = [
        (12, 1, T0, "OnError", "b", "second"), (11, 1, T0, "OnError", "a", "File 17 missing"), (13, 2, T0, "OnTaskFailed", "a", "file 9 MISSING\nat 4"),
        (14, 3, T0, "onerror", "c", "File 1 missing"), (10, 4, T0 + dt.timedelta(1), "OnError", "d", "file 3 missing"), (9, 4, T0, "OnWarning", "d", "x"), (8, 5, T0, "OnError", "d", None),
    ]
    found = diagnosis.failure_triage(runs, spark.createDataFrame(logged, MESSAGES))
    assert sorted((r.execution_id, r.failed_step, r.signature, r.earlier_failures, r.previous_exec_id, r.packages) for r in found.collect()) == [
        (1, "a", "file # missing", 0, None, 2), (2, "a", "file # missing", 1, 1, 2), (3, "c", "file # missing", 0, None, 2),
        (4, "d", "file # missing", 2, 2, 2), (5, None, None, 0, None, 0),
    ]


def test_drift_matches_sql(spark, sf001, odd):
    for tables in (sf001, odd):
        assert assert_matches(jobs.schema_drift(spark, tables), tables, jobs.SCHEMA_DRIFT_SQL)


def test_an_offline_database_has_not_lost_its_tables(spark):
    def column(day, database, table, ordinal, name, kind="int", nullable=True):
        return (T0 + dt.timedelta(day), "s", database, "dbo", table, ordinal, name, kind, 4, 10, 0, nullable)

    rows = [
        column(0, "a", "t", 1, "id"), column(0, "a", "t", 2, "Note"), column(0, "a", "gone", 1, "x"), column(0, "b", "t", 1, "id"), column(1, "b", "t", 1, "id"),
        column(2, "a", "t", 5, "ID "), column(2, "a", "t", 6, "note", "INT", False), column(2, "a", "t", 7, "NOTE", "int"), column(2, "a", "new", 1, "x"), column(2, "a", "new", 2, "y"),
        column(2, "b", "t", 2, "key"),
    ]
    schema = (
        "capture_time timestamp_ntz, server_name string, database_name string, schema_name string, table_name string, column_ordinal int, "
        "column_name string, type_name string, max_length int, precision int, scale int, is_nullable boolean"
    )
    found = drift.schema_drift(spark.createDataFrame(rows + rows[:3], schema)).drop("server_name", "schema_name", "captured_at")
    assert sorted(map(str, (tuple(r) for r in found.collect()))) == sorted(map(str, [
        ("a", "t", "note", "column changed", "int NULL", "INT NOT NULL"), ("a", "gone", None, "table dropped", None, None), ("a", "new", None, "table added", None, None),
        ("b", "t", "id", "column dropped", "int NULL", None), ("b", "t", "key", "column added", None, "int NULL"),
    ]))
