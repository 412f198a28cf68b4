import math
import random

import duckdb

from loadwright.operators import change_points
from loadwright.plans import analytics as jobs


def plain_segments(values, first=0):
    """Segments of a series by trying every cut, as (start, length, mean)."""

    def spread(part):
        mean = math.fsum(part) / len(part)
        return math.fsum((v - mean) ** 2 for v in part)

    n, whole = len(values), spread(values)
    gains = [(whole - spread(values[:i]) - spread(values[i:]), i) for i in range(5, n - 4)]
    if gains:
        most = max(gains)[0]
        gain, cut = next(g for g in gains if g[0] >= most - 1e-9)
        if gain > 1e-9 and gain * (n - 2) >= 16 * (whole - gain):
            return plain_segments(values[:cut], first) + plain_segments(values[cut:], first + cut)
    return [(first, n, math.fsum(values) / n)]


def same(found, want):
    assert len(found) == len(want)
    for f, w in zip(sorted(found), sorted(want)):
        assert f[:-1] == w[:-1] and math.isclose(f[-1], w[-1], rel_tol=1e-9, abs_tol=1e-9), (f, w)


def test_planted_shifts_are_found_in_a_busy_series(spark):
    rng = random.Random(8)
    # Made-up series: one with most values and a few shifts, short ones, and one without any change.
    series = {"busy": [rng.gauss(level, 1) for level, n in ((5, 700), (9, 60), (5, 900), (5.8, 400)) for _ in range(n)]}
    series |= {f"s{i}": [rng.gauss(i % 3 * (j > 9), 0.3) for j in range(i)] for i in range(1, 25)} | {"flat": [2.0] * 30, "step": [0.0] * 10 + [1.0] * 10}
    rows = [(name, 10 * i, v) for name, values in series.items() for i, v in enumerate(values)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.createDataFrame(rows, "name string, id long, v double").repartition(5)
    found = [(r.name, r.segment, r.first // 10, r.last // 10 - r.first // 10 + 1, r.runs, r.level) for r in change_points.segment_levels(df, ["name"], "id", "v").collect()]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    want = [(name, place, start, n, n, mean) for name, values in series.items() for place, (start, n, mean) in enumerate(plain_segments(values), 1)]
    same(found, want)
    assert sum(f[0] == "busy" for f in found) >= 4 and sum(f[0] == "step" for f in found) == 2


def test_packages_equal_trying_every_cut(spark, sf001, odd):
    for tables in (sf001, odd):
        want = []
        for measure, value, kept in (
            ("duration", "ln((epoch_us(end_time) - epoch_us(start_time)) / 1e6)", "status = 7 AND end_time > start_time"), ("failures", "(status = 4)::DOUBLE", "status IN (4, 7)"),
        ):
            series = duckdb.sql(f"""
                SELECT lower(rtrim(folder_name, ' ')) f, lower(rtrim(project_name, ' ')) p, lower(rtrim(package_name, ' ')) n,
                       list(execution_id ORDER BY execution_id), list({value} ORDER BY execution_id)
                FROM '{tables}/executions.parquet' WHERE {kept} GROUP BY ALL""").fetchall()
            for *package, ids, values in series:
                for place, (start, n, mean) in enumerate(plain_segments(values), 1):
                    want.append((*package, measure, place, ids[start], ids[start + n - 1], n, math.exp(mean) if measure == "duration" else mean))
        found = [(*(name.rstrip(" ").lower() for name in r[:3]), *r[3:]) for r in jobs.package_change_points(spark, tables).collect()]
        same(found, want)
