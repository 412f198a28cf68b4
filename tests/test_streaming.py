import uuid

import pytest
from pyspark.sql import functions as F

from loadwright.operators import ingest
from loadwright.operators.loads import Warehouse
from loadwright.plans import ingest as jobs
from loadwright.plans import monitoring
from loadwright.streaming import messages as stream_messages
from loadwright.streaming import status as stream_status
from tests.oracle import assert_matches

CASES = [
    (jobs.ingest_event_messages, jobs.INGEST_EVENT_MESSAGES_SQL),
    (jobs.ingest_executions, jobs.INGEST_EXECUTIONS_SQL),
    (jobs.stream_error_counts, jobs.STREAM_ERROR_COUNTS_SQL),
    (jobs.stream_error_alerts, jobs.STREAM_ERROR_ALERTS_SQL),
    (jobs.stream_run_status, monitoring.RUN_STATUS_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_matches(job(spark, tables), tables, sql)


LOG_STREAMS = [(job, sql) for job, sql in CASES if job in (jobs.stream_error_alerts, jobs.stream_error_counts, jobs.stream_run_status,)]


@pytest.mark.parametrize("job,sql", LOG_STREAMS, ids=[c[0].__name__ for c in LOG_STREAMS])
def test_stream_reads_logs_of_several_files(spark, sf0001, tmp_path, job, sql):
    for log in ("executions", "event_messages"):
        spark.read.parquet(f"{sf0001}/{log}.parquet").repartition(3).write.parquet(f"{tmp_path}/{log}.parquet")
    assert_matches(job(spark, str(tmp_path)), sf0001, sql)


@pytest.fixture()
def wh(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "wh"), database_prefix=f"s{uuid.uuid4().hex[:6]}_")


def _split(df, folder, parts, seed):
    """Write ``df`` in ``parts`` files of shuffled rows, as separate arrivals."""
    shuffled = df.withColumn("_part", (F.rand(seed) * parts).cast("int"))
    paths = []
    for i in range(parts):
        path = f"{folder}/part-{i:03d}"
        shuffled.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _arrive(spark, paths, landing):
    for p in paths:
        spark.read.parquet(p).coalesce(1).write.mode("append").parquet(landing)


def test_run_status_over_batches_and_restart(spark, sf001, wh, tmp_path):
    runs = spark.read.parquet(f"{sf001}/executions.parquet")
    parts = _split(runs, str(tmp_path / "parts"), 6, seed=3)
    landing, ck = str(tmp_path / "landing"), str(tmp_path / "ck")
    _arrive(spark, parts[:3], landing)
    stream_status.stream_run_status(spark, landing, wh, ck, max_files_per_trigger=1)
    _arrive(spark, parts[3:], landing)
    out = stream_status.stream_run_status(spark, landing, wh, ck, max_files_per_trigger=1)
    assert_matches(out, sf001, monitoring.RUN_STATUS_REPORT_SQL)


def test_error_counts_restart_does_not_double_count(spark, sf001, wh, tmp_path):
    messages = spark.read.parquet(f"{sf001}/event_messages.parquet")
    parts = _split(messages, str(tmp_path / "parts"), 4, seed=5)
    landing, ck = str(tmp_path / "landing"), str(tmp_path / "ck")
    _arrive(spark, parts[:2], landing)
    stream_messages.stream_error_counts(spark, landing, wh, ck, max_files_per_trigger=1)
    stream_messages.stream_error_counts(spark, landing, wh, ck, max_files_per_trigger=1)
    _arrive(spark, parts[2:], landing)
    out = stream_messages.stream_error_counts(spark, landing, wh, ck, max_files_per_trigger=1)
    assert_matches(out, sf001, jobs.STREAM_ERROR_COUNTS_SQL)


def test_alerts_when_messages_arrive_before_runs(spark, sf001, tmp_path):
    runs_landing, msg_landing = str(tmp_path / "runs"), str(tmp_path / "msgs")
    out, ck = str(tmp_path / "alerts"), str(tmp_path / "ck")
    spark.read.parquet(f"{sf001}/event_messages.parquet").write.parquet(msg_landing)
    spark.read.parquet(f"{sf001}/executions.parquet").limit(0).write.parquet(runs_landing)
    first = stream_messages.stream_error_alerts(spark, runs_landing, msg_landing, out, ck)
    assert first.count() == 0
    spark.read.parquet(f"{sf001}/executions.parquet").write.mode("append").parquet(runs_landing)
    second = stream_messages.stream_error_alerts(spark, runs_landing, msg_landing, out, ck)
    assert_matches(second, sf001, jobs.STREAM_ERROR_ALERTS_SQL)


def test_ingest_executions_later_export_wins_and_rerun_is_stable(spark, sf001, wh, tmp_path):
    runs = spark.read.parquet(f"{sf001}/executions.parquet")
    older = str(tmp_path / "older")
    # A made-up earlier export in which every run still reads as running.
    runs.withColumn("status", F.lit(2)).write.parquet(older)
    newer = f"{sf001}/executions.parquet"
    first = ingest.ingest_executions(spark, [older, newer], wh)
    assert_matches(first, sf001, jobs.INGEST_EXECUTIONS_SQL)
    again = ingest.ingest_executions(spark, [newer], wh)
    assert_matches(again, sf001, jobs.INGEST_EXECUTIONS_SQL)


def test_ingest_sets_aside_unparseable_rows(spark, wh, tmp_path):
    path = tmp_path / "messages.csv"
    # Made-up export lines: one good row, one with a bad id, one with no time.
    path.write_text(
        "1,10,2026-12-01 10:00:00,120,10,OnError,p,s,x,boom\n"
        "x,10,2026-12-01 10:00:00,120,10,OnError,p,s,x,bad id\n"
        "3,10,,120,10,OnError,p,s,x,no time\n"
        "1,10,2026-12-01 10:00:00,120,10,OnError,p,s,x,boom\n"
    )
    out = ingest.ingest_event_messages(spark, [str(path)], wh, fmt="csv")
    assert [r.event_message_id for r in out.collect()] == [1]
    assert wh.read("ssis", "event_messages_rejected").count() == 2


def test_error_counts_with_bounded_state(spark, sf001, wh, tmp_path):
    messages = spark.read.parquet(f"{sf001}/event_messages.parquet")
    landing = str(tmp_path / "landing")
    messages.write.parquet(landing)
    stream = stream_messages.file_stream(spark, landing, ingest.MESSAGE_SCHEMA)
    counts = stream_messages.error_counts(stream, allowed_lateness="365 days")
    query = (
        counts.writeStream.outputMode("complete").format("memory").queryName(f"counts_{uuid.uuid4().hex[:6]}")
        .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    got = spark.table(query.name).select(F.col("window.start").alias("window_start"), "event_name", "messages")
    assert_matches(got, sf001, jobs.STREAM_ERROR_COUNTS_SQL)


def test_ingest_executions_rejects_rows_without_id(spark, wh, tmp_path):
    path = tmp_path / "runs.csv"
    # Made-up export lines: a good run, one without an id, one whose status does not parse.
    path.write_text(
        "5,f,p,Masterpackage_A,7,2026-12-01 10:00:00,2026-12-01 10:05:00,u,s,PROD\n"
        ",f,p,Masterpackage_A,7,2026-12-01 10:00:00,2026-12-01 10:05:00,u,s,PROD\n"
        "6,f,p,Masterpackage_A,seven,2026-12-01 10:00:00,,u,s,PROD\n"
    )
    out = ingest.ingest_executions(spark, [str(path)], wh, fmt="csv")
    assert [(r.execution_id, r.valid_status, r.valid_times) for r in out.collect()] == [(5, True, True)]
    assert wh.read("ssis", "executions_rejected").count() == 2
