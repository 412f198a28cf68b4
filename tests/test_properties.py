from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loadwright.functions import like, minute_boundaries
from loadwright.operators import clean
from loadwright.operators import runs as ops


def like_brute_force(value: str, pattern: str) -> bool:
    """Brute-force LIKE: %, _, [set], [^set], [a-z], no escape; case and trailing spaces ignored."""
    v, p = value.rstrip(" ").lower(), pattern.rstrip(" ").lower()

    def match(i: int, j: int) -> bool:
        if j == len(p):
            return i == len(v)
        c = p[j]
        if c == "%":
            return any(match(k, j + 1) for k in range(i, len(v) + 1))
        if i == len(v):
            return False
        if c == "_":
            return match(i + 1, j + 1)
        if c == "[" and "]" in p[j + 1:]:
            end = p.index("]", j + 1)
            body = p[j + 1:end]
            neg = body.startswith("^")
            body = body[1:] if neg else body
            hit, k = False, 0
            while k < len(body):
                if k + 2 < len(body) and body[k + 1] == "-":
                    hit |= body[k] <= v[i] <= body[k + 2]
                    k += 3
                else:
                    hit |= body[k] == v[i]
                    k += 1
            if not body:
                return neg and match(i + 1, end + 1)
            return (hit != neg) and match(i + 1, end + 1)
        return c == v[i] and match(i + 1, j + 1)

    return match(0, 0)


ALPHABET = st.sampled_from(list("abAB _%[]^-\\.*+"))


@settings(max_examples=60, deadline=None)
@given(values=st.lists(st.text(ALPHABET, max_size=6), min_size=1, max_size=8), pattern=st.text(ALPHABET, max_size=5))
def test_like_matches_brute_force(spark, values, pattern):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i for r in df.where(like("v", pattern)).collect()}
    assert got == {i for i, v in enumerate(values) if like_brute_force(v, pattern)}


@settings(max_examples=40, deadline=None)
@given(values=st.lists(st.one_of(st.none(), st.text(st.sampled_from(list("a ,\t\r\n ")), max_size=6)), min_size=1, max_size=8))
def test_trim_matches_strip_and_is_idempotent(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    once = clean.trim_columns(df)
    got = {r.i: r.v for r in once.collect()}
    assert got == {i: (None if v is None else v.strip("\t\n\r ")) for i, v in enumerate(values)}
    assert {r.i: r.v for r in clean.trim_columns(once).collect()} == got


@settings(max_examples=30, deadline=None)
@given(a=st.datetimes(), b=st.datetimes())
def test_minute_boundaries(spark, a, b):
    df = spark.createDataFrame([(a.isoformat(sep=" "), b.isoformat(sep=" "))], "a string, b string").select(
        F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b")
    )
    got = df.select(minute_boundaries("a", "b").alias("m")).first().m
    minutes = (b.replace(second=0, microsecond=0) - a.replace(second=0, microsecond=0)).total_seconds() // 60
    assert got == int(minutes)


def test_report_independent_of_partitioning(spark, sf001):
    runs = spark.read.parquet(f"{sf001}/executions.parquet")
    base = sorted(map(tuple, ops.run_status_report(runs, package="%").collect()), key=repr)
    for n in (1, 3, 17):
        again = sorted(map(tuple, ops.run_status_report(runs.repartition(n), package="%").collect()), key=repr)
        assert again == base
