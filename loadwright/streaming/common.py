"""Shared pieces of the streaming jobs: sources, triggers and per-batch publishing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from loadwright.operators.loads import Warehouse


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """A stream of the files landing in ``folder`` (optionally only those matching ``file_glob``)."""
    reader = spark.readStream.schema(schema).format(fmt)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def batch_version(batch_id: int) -> str:
    return f"b{batch_id:012d}"


def publish_each_batch(
    wh: Warehouse, namespace: str, name: str, shape: Callable[[DataFrame], DataFrame]
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function replacing table ``namespace.name`` with ``shape(batch)``.

    Every batch is written, also one replayed after a stop: it holds the whole
    result, so it replaces what the first attempt published. Reading it is also
    what lets Spark commit the query's state.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        version = batch_version(batch_id)
        out = shape(batch)
        path = wh.new_path(namespace, name, version)
        out.write.parquet(path)
        wh.publish(namespace, name, path, version, wh.spark.read.parquet(path).count())

    return publish


def run_until_caught_up(writer, trigger: dict | None = None) -> None:
    """Start a stream writer and wait: by default it processes what is available, then stops."""
    query = writer.trigger(**(trigger or {"availableNow": True})).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()
