import pytest

from loadwright.plans import analytics, ingest, loads, monitoring
from tests.oracle import assert_matches

CASES = [
    (monitoring.run_status_report, monitoring.RUN_STATUS_REPORT_SQL),
    (monitoring.recent_error_report, monitoring.RECENT_ERROR_REPORT_SQL),
    (monitoring.in_current_week, monitoring.IN_CURRENT_WEEK_SQL),
    (analytics.daily_status_counts, analytics.DAILY_STATUS_COUNTS_SQL),
    (analytics.stuck_runs, analytics.STUCK_RUNS_SQL),
    (analytics.peak_concurrent_runs, analytics.PEAK_CONCURRENT_RUNS_SQL),
    (analytics.error_messages_by_package_week, analytics.ERROR_MESSAGES_BY_PACKAGE_WEEK_SQL),
    (loads.stamp_audit, loads.STAMP_AUDIT_SQL),
    (loads.conform_types, loads.CONFORM_TYPES_SQL),
    (ingest.stream_error_counts, ingest.STREAM_ERROR_COUNTS_SQL),
]


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_results_do_not_depend_on_session_zone(spark, sf001, zone, job, sql):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        assert_matches(job(spark, sf001), sf001, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


ANSI_CASES = [
    (monitoring.run_status_report, monitoring.RUN_STATUS_REPORT_SQL),
    (analytics.package_run_summary, analytics.PACKAGE_RUN_SUMMARY_SQL),
    (analytics.package_duration_stats, analytics.PACKAGE_DURATION_STATS_SQL),
    (loads.conform_types, loads.CONFORM_TYPES_SQL),
    (loads.load_validation_report, loads.LOAD_VALIDATION_REPORT_SQL),
    (loads.checked_load, loads.CHECKED_LOAD_SQL),
    (loads.source_target_diff, loads.SOURCE_TARGET_DIFF_SQL),
]


@pytest.mark.parametrize("job,sql", ANSI_CASES, ids=[c[0].__name__ for c in ANSI_CASES])
def test_results_do_not_depend_on_ansi_mode(spark, sf001, job, sql):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        assert_matches(job(spark, sf001), sf001, sql)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
