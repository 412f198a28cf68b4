"""The package status report maintained over a stream of runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadwright.operators.ingest import RUN_SCHEMA
from loadwright.operators.loads import Warehouse
from loadwright.operators.runs import package_latest, report_from_latest
from loadwright.streaming.common import file_stream, publish_each_batch, run_until_caught_up


def stream_run_status(
    spark: SparkSession,
    runs_folder: str,
    wh: Warehouse,
    checkpoint: str,
    project: str = "%",
    package: str = "Masterpackage%",
    execution_id: int | None = None,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> DataFrame:
    """Maintain ``monitoring.run_status`` from run files; return it once caught up.

    The streaming state is one row per package (latest run and last success,
    both chosen by highest id), so a run arriving late never displaces a
    higher-id run. After each batch the report is recomputed from that state
    and published, equal to the batch status report over all runs so far.
    """
    stream = file_stream(spark, runs_folder, RUN_SCHEMA, file_glob, max_files_per_trigger)

    def shape(batch: DataFrame) -> DataFrame:
        return report_from_latest(batch, project, package, execution_id)

    writer = (
        package_latest(stream, package).writeStream.outputMode("complete")
        .foreachBatch(publish_each_batch(wh, "monitoring", "run_status", shape))
        .option("checkpointLocation", checkpoint)
    )
    wh.ensure_namespace("monitoring")
    run_until_caught_up(writer, trigger)
    return wh.read("monitoring", "run_status")
