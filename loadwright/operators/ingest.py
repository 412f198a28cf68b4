"""Ingest run-log and message-log exports into warehouse tables.

Files are read with their declared schema, never inferred. Invalid rows are
set aside in a quarantine table instead of failing the job or vanishing, and
each published table is a new version (see :mod:`loadwright.operators.loads`),
so a stopped ingest leaves the previous table readable and a rerun over the
same files publishes the same rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadwright.operators.loads import Warehouse

# Declared schema of the message log.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("event_message_id", T.LongType()),
    T.StructField("operation_id", T.LongType()),
    T.StructField("message_time", T.TimestampNTZType()),
    T.StructField("message_type", T.IntegerType()),
    T.StructField("message_source_type", T.IntegerType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("package_name", T.StringType()),
    T.StructField("message_source_name", T.StringType()),
    T.StructField("execution_path", T.StringType()),
    T.StructField("message", T.StringType()),
])

# Declared schema of the run log.
RUN_SCHEMA = T.StructType([
    T.StructField("execution_id", T.LongType()),
    T.StructField("folder_name", T.StringType()),
    T.StructField("project_name", T.StringType()),
    T.StructField("package_name", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("end_time", T.TimestampNTZType()),
    T.StructField("executed_as_name", T.StringType()),
    T.StructField("server_name", T.StringType()),
    T.StructField("environment_name", T.StringType()),
])

CORRUPT = "_corrupt_record"
TEXT_FORMATS = ("csv", "json")


def read_declared(
    spark: SparkSession, paths: Sequence[str], schema: T.StructType, fmt: str = "parquet", options: dict | None = None
) -> DataFrame:
    """Read files with a declared schema.

    Text formats are read permissively: a row whose values do not parse keeps
    its raw text in ``_corrupt_record`` so it can be set aside. Columnar files
    carry their types, and ``_corrupt_record`` is then always NULL.
    """
    reader = spark.read.options(**(options or {}))
    if fmt in TEXT_FORMATS:
        with_corrupt = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())])
        df = reader.schema(with_corrupt).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT).format(fmt).load(list(paths))
        return df
    df = reader.schema(schema).format(fmt).load(list(paths))
    return df.withColumn(CORRUPT, F.lit(None).cast("string"))


def ingest_event_messages(
    spark: SparkSession,
    paths: Sequence[str],
    wh: Warehouse,
    namespace: str = "ssis",
    name: str = "event_messages",
    fmt: str = "parquet",
) -> DataFrame:
    """Write the message table from raw files; return the published table.

    A row is invalid when its id, operation id or time is NULL or a value does
    not parse; invalid rows go to ``<name>_rejected``. Redelivered rows repeat
    an ``event_message_id`` and are identical, so one copy is kept. The table
    is range-partitioned by id, so each file covers an id range.
    """
    raw = read_declared(spark, paths, MESSAGE_SCHEMA, fmt)
    invalid = (
        F.col(CORRUPT).isNotNull() | F.col("event_message_id").isNull() | F.col("operation_id").isNull()
        | F.col("message_time").isNull()
    )
    flagged = raw.withColumn("_invalid", invalid)
    # Range partitioning on the id clusters equal ids, so dropping the copies
    # and sorting for the write happen in the same tasks: one shuffle in all.
    valid = (
        flagged.where(~F.col("_invalid")).select(*MESSAGE_SCHEMA.names)
        .repartitionByRange("event_message_id")
        .dropDuplicates(["event_message_id"])
        .sortWithinPartitions("event_message_id")
    )
    rejected = flagged.where(F.col("_invalid")).select(*MESSAGE_SCHEMA.names, CORRUPT)
    version = f"u{uuid.uuid4().hex}"
    wh.ensure_namespace(namespace)
    table_path = wh.new_path(namespace, name, version)
    reject_path = wh.new_path(namespace, f"{name}_rejected", version)
    valid.write.parquet(table_path)
    rejected.write.parquet(reject_path)
    wh.publish(namespace, f"{name}_rejected", reject_path, version, spark.read.parquet(reject_path).count())
    wh.publish(namespace, name, table_path, version, spark.read.parquet(table_path).count())
    return wh.read(namespace, name)


def _ordered_export(spark: SparkSession, path: str, seq: int, fmt: str) -> DataFrame:
    df = read_declared(spark, [path], RUN_SCHEMA, fmt)
    if fmt == "parquet":
        position = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")]
    else:
        position = [F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_row")]
    return df.select(*RUN_SCHEMA.names, CORRUPT, F.lit(seq).alias("_export"), *position)


def ingest_executions(
    spark: SparkSession,
    exports: Sequence[str],
    wh: Warehouse,
    namespace: str = "ssis",
    name: str = "executions",
    fmt: str = "parquet",
) -> DataFrame:
    """Upsert run-log exports, in the given order, into the run table; return it.

    Rows without ``execution_id`` (or that do not parse) are rejected into
    ``<name>_rejected`` with the export they came from. A later export replaces an
    earlier row of the same id, and within one export the last row in file
    order wins; ids never seen are inserted and nothing is deleted. The
    result flags ``valid_status`` (1..9) and ``valid_times`` (end not before
    start, or end NULL). Rerunning the same exports changes nothing.
    """
    parts = []
    if wh.exists(namespace, name):
        parts.append(
            wh.read(namespace, name).select(
                *RUN_SCHEMA.names, F.lit(None).cast("string").alias(CORRUPT), F.lit(-1).alias("_export"),
                F.lit("").alias("_file"), F.lit(0).cast("long").alias("_row"),
            )
        )
    parts += [_ordered_export(spark, p, i, fmt) for i, p in enumerate(exports)]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    rejected = rows.where(F.col("execution_id").isNull() | F.col(CORRUPT).isNotNull())
    # Range partitioning on the id serves both the "latest row per id" window
    # and the sorted write, so the merge costs one shuffle.
    rows = rows.where(F.col("execution_id").isNotNull() & F.col(CORRUPT).isNull()).repartitionByRange("execution_id")
    newest = Window.partitionBy("execution_id").orderBy(F.desc("_export"), F.desc("_file"), F.desc("_row"))
    merged = rows.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") == 1)
    status, start, end = F.col("status"), F.col("start_time"), F.col("end_time")
    table = merged.select(
        *RUN_SCHEMA.names,
        F.coalesce(status.between(1, 9), F.lit(False)).alias("valid_status"),
        F.coalesce((start.isNull() & end.isNull()) | end.isNull() | (end >= start), F.lit(False)).alias("valid_times"),
    )
    version = f"u{uuid.uuid4().hex}"
    wh.ensure_namespace(namespace)
    path = wh.new_path(namespace, name, version)
    reject_path = wh.new_path(namespace, f"{name}_rejected", version)
    table.sortWithinPartitions("execution_id").write.parquet(path)
    rejected.select(*RUN_SCHEMA.names, CORRUPT, "_export").write.parquet(reject_path)
    wh.publish(namespace, f"{name}_rejected", reject_path, version, spark.read.parquet(reject_path).count())
    wh.publish(namespace, name, path, version, spark.read.parquet(path).count())
    return wh.read(namespace, name)
