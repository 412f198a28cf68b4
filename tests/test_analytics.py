import pytest

from loadwright.plans import analytics as jobs
from tests.oracle import assert_matches

CASES = [
    (jobs.package_run_summary, jobs.PACKAGE_RUN_SUMMARY_SQL, False),
    (jobs.package_duration_stats, jobs.PACKAGE_DURATION_STATS_SQL, False),
    (jobs.daily_status_counts, jobs.DAILY_STATUS_COUNTS_SQL, False),
    (jobs.failure_streaks, jobs.FAILURE_STREAKS_SQL, False),
    (jobs.recovery_times, jobs.RECOVERY_TIMES_SQL, False),
    (jobs.stuck_runs, jobs.STUCK_RUNS_SQL, False),
    (jobs.long_running_runs, jobs.LONG_RUNNING_RUNS_SQL, False),
    (jobs.peak_concurrent_runs, jobs.PEAK_CONCURRENT_RUNS_SQL, False),
    (jobs.messages_per_run, jobs.MESSAGES_PER_RUN_SQL, False),
    (jobs.orphan_messages, jobs.ORPHAN_MESSAGES_SQL, False),
    (jobs.top_error_messages, jobs.TOP_ERROR_MESSAGES_SQL, True),
    (jobs.error_messages_by_package_week, jobs.ERROR_MESSAGES_BY_PACKAGE_WEEK_SQL, False),
    (jobs.package_run_gaps, jobs.PACKAGE_RUN_GAPS_SQL, False),
    (jobs.environment_failure_rates, jobs.ENVIRONMENT_FAILURE_RATES_SQL, False),
    (jobs.messages_outside_run, jobs.MESSAGES_OUTSIDE_RUN_SQL, False),
    (jobs.step_profile, jobs.STEP_PROFILE_SQL, False),
    (jobs.failure_triage, jobs.FAILURE_TRIAGE_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql, ordered):
    tables = request.getfixturevalue(folder)
    assert_matches(job(spark, tables), tables, sql, ordered=ordered)


def test_reports_over_ingested_messages_skip_deduplication(spark, sf001, tmp_path):
    import uuid

    from loadwright.operators import ingest
    from loadwright.operators import messages as msg
    from loadwright.operators.loads import Warehouse
    from tests.oracle import rows_of

    wh = Warehouse(spark, str(tmp_path / "wh"), database_prefix=f"m{uuid.uuid4().hex[:6]}_")
    clean = ingest.ingest_event_messages(spark, [f"{sf001}/event_messages.parquet"], wh)
    raw = spark.read.parquet(f"{sf001}/event_messages.parquet")
    runs = spark.read.parquet(f"{sf001}/executions.parquet")
    import contextlib
    import io

    fast = msg.messages_per_run(runs, clean, unique=True)
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        fast.explain(extended=True)
    assert "Deduplicate" not in plan.getvalue()
    assert sorted(rows_of(fast)) == sorted(rows_of(msg.messages_per_run(runs, raw)))
    assert rows_of(msg.top_error_messages(clean, unique=True)) == rows_of(msg.top_error_messages(raw))


def test_repeated_runs_are_never_broadcast(spark, sf0001, monkeypatch):
    import contextlib
    import io

    from loadwright.operators import messages as msg

    monkeypatch.setattr(msg, "BUSY_MESSAGES", 5)
    out = jobs.messages_outside_run(spark, sf0001)
    assert_matches(out, sf0001, jobs.MESSAGES_OUTSIDE_RUN_SQL)
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        out.explain()
    joins = [line for line in plan.getvalue().splitlines() if "Join [" in line and "split#" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
