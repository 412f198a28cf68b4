import datetime as dt

import pytest
from pyspark.sql import Row

from loadwright.operators import runs as ops
from loadwright.plans import monitoring as jobs
from tests.oracle import assert_matches

CASES = [
    (jobs.run_status_report, jobs.RUN_STATUS_REPORT_SQL, True),
    (jobs.recent_failure_gate, jobs.RECENT_FAILURE_GATE_SQL, False),
    (jobs.recent_error_report, jobs.RECENT_ERROR_REPORT_SQL, True),
    (jobs.filter_runs, jobs.FILTER_RUNS_SQL, False),
    (jobs.latest_run_ids, jobs.LATEST_RUN_IDS_SQL, False),
    (jobs.attach_runs, jobs.ATTACH_RUNS_SQL, False),
    (jobs.in_current_week, jobs.IN_CURRENT_WEEK_SQL, False),
    (jobs.decode_status, jobs.DECODE_STATUS_SQL, False),
    (jobs.run_durations, jobs.RUN_DURATIONS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql, ordered):
    tables = request.getfixturevalue(folder)
    assert_matches(job(spark, tables), tables, sql, ordered=ordered)


def _t(day, hms):
    return dt.datetime.strptime(f"2024-01-{day:02d} {hms}", "%Y-%m-%d %H:%M:%S")


@pytest.fixture(scope="module")
def edge_runs(spark):
    # A hand-made run log: January 2024, the 7th is a Sunday.
    rows = [
        (1, "f1", "p1", "Masterpackage_A", 7, _t(5, "10:00:00"), _t(5, "10:05:00")),
        (2, "f1", "p1", "Masterpackage_A", 4, _t(7, "00:00:59"), _t(7, "00:01:00")),
        (3, "f1", "p1", "Masterpackage_B", 4, _t(6, "23:00:00"), _t(6, "23:59:59")),
        (4, "f1", "p1", "MASTERPACKAGE_C", 7, _t(8, "09:00:00"), _t(8, "09:00:59")),
        (5, "f2", "p1", "Masterpackage_A", 2, _t(9, "08:00:00"), None),
        (6, "f1", "p1", "Child_X", 4, _t(9, "09:00:00"), _t(9, "09:10:00")),
        (7, "f1", "p2", "Masterpackage_D", 10, _t(9, "11:00:00"), _t(9, "11:30:00")),
    ]
    schema = (
        "execution_id long, folder_name string, project_name string, package_name string, "
        "status int, start_time timestamp_ntz, end_time timestamp_ntz"
    )
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def edge_messages(spark):
    rows = [(1, 2, "OnError"), (2, 2, "OnInformation"), (3, 2, "OnError"), (4, 3, "OnError"),
            (5, 4, "OnError"), (6, 5, "OnError"), (7, 6, "OnError")]
    return spark.createDataFrame(
        [(i, op, name, _t(9, "12:00:00"), f"message {i}") for i, op, name in rows],
        "event_message_id long, operation_id long, event_name string, message_time timestamp_ntz, message string",
    )


def test_report_edges(edge_runs):
    got = [(r.exec_id, r.elapsed_time_min, r.ls_exec_id) for r in ops.run_status_report(edge_runs).collect()]
    assert got == [(7, 30, 0), (5, None, 0), (4, 0, None), (3, 59, 0), (2, 1, 1)]
    desc = {r.exec_id: r.status_desc for r in ops.run_status_report(edge_runs).collect()}
    assert desc[7] is None and desc[2] == "Failed"


def test_execution_id_filter_applies_after_latest(edge_runs):
    assert ops.run_status_report(edge_runs, execution_id=1).count() == 0
    assert ops.run_status_report(edge_runs, execution_id=2).count() == 1


@pytest.mark.parametrize(
    "as_of,expected",
    [(_t(10, "00:00:00"), [5, 1, 3]), (_t(14, "00:00:00"), []), (_t(3, "00:00:00"), [5, 4, 1, 3])],
)
def test_error_report_gate(edge_runs, edge_messages, as_of, expected):
    report = ops.run_status_report(edge_runs)
    got = [r.event_message_id for r in ops.recent_error_report(report, edge_messages, as_of).collect()]
    assert got == expected


def test_closed_gate_hides_errors(edge_runs, edge_messages):
    report = ops.run_status_report(edge_runs.where("execution_id <> 2"))
    assert ops.recent_error_report(report, edge_messages, _t(10, "00:00:00")).count() == 0
    gate = ops.recent_failure_gate(report, _t(10, "00:00:00")).collect()
    assert gate == [Row(gate_open=False, failed_this_week=0)]


def test_like_patterns(spark):
    from loadwright.functions import like_regex

    df = spark.createDataFrame(
        [("Masterpackage_A ",), ("MASTERPACKAGE_b",), ("child",), (None,), ("a\\b",), ("x_y",)], "n string"
    )
    def hits(p):
        return sorted(r.n for r in df.where(__import__("loadwright.functions", fromlist=["like"]).like("n", p)).collect())
    assert hits("masterpackage%") == ["MASTERPACKAGE_b", "Masterpackage_A "]
    assert hits("%[a]") == ["Masterpackage_A "]
    assert hits("%[^a-c]") == ["child", "x_y"]
    assert hits("a\\b") == ["a\\b"]
    assert hits("x_y") == ["x_y"]
    assert like_regex("[") == "(?s)^\\[\\z"


def test_error_report_over_unique_log(edge_runs, edge_messages):
    report = ops.run_status_report(edge_runs)
    as_of = _t(10, "00:00:00")
    fast = [r.event_message_id for r in ops.recent_error_report(report, edge_messages, as_of, unique=True).collect()]
    assert fast == [r.event_message_id for r in ops.recent_error_report(report, edge_messages, as_of).collect()]
