import contextlib
import io
import re

import pytest

from loadwright.plans import analytics, catalog, loads, monitoring


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


JOBS = [
    monitoring.run_status_report, monitoring.recent_error_report, monitoring.attach_runs,
    analytics.package_duration_stats, analytics.messages_per_run, analytics.top_error_messages,
    analytics.recovery_times, analytics.peak_concurrent_runs,
    catalog.column_inventory, catalog.load_manifest, catalog.missing_objects,
    loads.conform_types, loads.key_violations, loads.source_target_diff, loads.trim_columns,
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_plan(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)


def test_status_report_reads_only_needed_columns(spark, sf001):
    text = plan_text(monitoring.run_status_report(spark, sf001))
    assert "executed_as_name" not in text and "environment_name" not in text


def test_stuck_runs_push_filters_into_scan(spark, sf001):
    text = plan_text(analytics.stuck_runs(spark, sf001))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert pushed and "IsNull(end_time)" in pushed[0] and "IsNotNull(start_time)" in pushed[0]


def test_key_check_reads_only_key_columns(spark, sf001):
    text = plan_text(loads.load_reconciliation(spark, sf001))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all(s == "ReadSchema: struct<journal_id:bigint,line_no:int>" for s in schemas)


@pytest.mark.parametrize("job", [loads.stage_load, loads.quarantine_load], ids=["stage_load", "quarantine_load"])
def test_loads_write_after_a_single_shuffle(spark, sf001, job, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    written = []
    real = DataFrameWriter.parquet

    def capture(self, path, *args, **kwargs):
        written.append(self._df)
        return real(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture)
    job(spark, sf001)
    monkeypatch.setattr(DataFrameWriter, "parquet", real)
    data_writes = [df for df in written if "Exchange" in plan_text(df)]
    assert data_writes
    for df in data_writes:
        text = plan_text(df)
        exchanges = [line for line in text.splitlines() if re.match(r"^\(\d+\) Exchange", line)]
        assert len(exchanges) == 1 and "rangepartitioning" in text, text


def test_ingest_deduplicates_inside_the_write_shuffle(spark, sf001, monkeypatch, tmp_path):
    import uuid

    from pyspark.sql.readwriter import DataFrameWriter

    from loadwright.operators import ingest
    from loadwright.operators.loads import Warehouse

    written = []
    real = DataFrameWriter.parquet

    def capture(self, path, *args, **kwargs):
        written.append(self._df)
        return real(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture)
    wh = Warehouse(spark, str(tmp_path / "wh"), database_prefix=f"p{uuid.uuid4().hex[:6]}_")
    ingest.ingest_event_messages(spark, [f"{sf001}/event_messages.parquet"], wh)
    monkeypatch.setattr(DataFrameWriter, "parquet", real)
    table_plan = plan_text(written[0])
    assert sum(1 for line in table_plan.splitlines() if re.match(r"^\(\d+\) Exchange", line)) == 1


@pytest.mark.parametrize("job", [loads.key_violations, loads.source_target_diff], ids=["key_violations", "source_target_diff"])
def test_comparing_rows_shuffles_no_wide_column(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    exchanges = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", text)
    assert exchanges and not any("memo" in e for e in exchanges)
