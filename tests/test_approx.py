import math

import pytest

from loadwright.plans import approx as jobs
from loadwright.plans.analytics import SIGNATURE_SQL
from tests.oracle import duck


def _by_first(rows):
    return {r[0]: r[1:] for r in rows}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_distinct_estimates_within_ten_percent(spark, request, folder):
    tables = request.getfixturevalue(folder)
    _, exact = duck(tables, """
        SELECT folder_name, count(DISTINCT (lower(rtrim(project_name, ' ')), lower(rtrim(package_name, ' ')))),
               count(DISTINCT executed_as_name)
        FROM executions GROUP BY folder_name""")
    got = _by_first([tuple(r) for r in jobs.approx_distinct_packages(spark, tables).collect()])
    assert set(got) == set(_by_first(exact))
    for folder_name, (packages, accounts) in _by_first(exact).items():
        est_p, est_a = got[folder_name]
        assert abs(est_p - packages) <= 0.1 * packages
        assert abs(est_a - accounts) <= 0.1 * accounts


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_quantiles_rank_within_one_percent(spark, request, folder):
    tables = request.getfixturevalue(folder)
    _, rows = duck(tables, """
        SELECT folder_name, list((epoch_us(end_time) - epoch_us(start_time)) / 1e6 ORDER BY 1) FROM executions
        WHERE status = 7 AND start_time IS NOT NULL AND end_time IS NOT NULL AND end_time >= start_time
        GROUP BY folder_name""")
    exact = dict(rows)
    got = {r.folder_name: r for r in jobs.approx_duration_quantiles(spark, tables).collect()}
    assert set(got) == set(exact)
    for name, durations in exact.items():
        durations = sorted(durations)
        n = len(durations)
        assert got[name].runs == n
        for q, value in ((0.5, got[name].p50_s), (0.9, got[name].p90_s), (0.99, got[name].p99_s)):
            ranks = [i for i, d in enumerate(durations) if math.isclose(d, value, abs_tol=1e-6)]
            # The nearest whole rank can be up to half a rank away from q * (n - 1).
            assert ranks and min(abs(r - q * (n - 1)) for r in ranks) <= max(0.01 * n, 0.5) + 1e-9


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_heavy_hitters_bounds(spark, request, folder):
    tables = request.getfixturevalue(folder)
    _, rows = duck(tables, f"""
        SELECT {SIGNATURE_SQL} AS s, count(*) FROM (SELECT DISTINCT ON (event_message_id) * FROM event_messages)
        WHERE lower(rtrim(event_name, ' ')) IN ('onerror', 'ontaskfailed') AND message IS NOT NULL GROUP BY 1""")
    exact = dict(rows)
    n = sum(exact.values())
    got = {r.signature: r.messages_est for r in jobs.approx_top_error_messages(spark, tables).collect()}
    for sig, count in exact.items():
        if count > 0.02 * n:
            assert sig in got
    for sig, est in got.items():
        assert exact[sig] >= 0.01 * n
        assert abs(est - exact[sig]) <= 0.005 * n


def test_sample_is_bernoulli_and_repeatable(spark, sf001):
    source = spark.read.parquet(f"{sf001}/journal_lines.parquet")
    n = source.count()
    a = jobs.sample_source_preview(spark, sf001)
    b = jobs.sample_source_preview(spark, sf001)
    k = a.count()
    assert abs(k - n * 0.01) <= 4 * math.sqrt(n * 0.01 * 0.99)
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))
    assert a.exceptAll(source).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_volume_sketch(spark, request, folder):
    tables = request.getfixturevalue(folder)
    _, rows = duck(tables, """
        SELECT date_trunc('hour', message_time), count(*), count(DISTINCT operation_id) FROM event_messages GROUP BY 1""")
    exact = _by_first(rows)
    got = _by_first([tuple(r) for r in jobs.message_volume_sketch(spark, tables).collect()])
    assert set(got) == set(exact)
    for hour, (messages, ops) in exact.items():
        assert got[hour][0] == messages
        assert abs(got[hour][1] - ops) <= 0.1 * ops
