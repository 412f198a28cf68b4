"""Load the raw extracts of many tables in one go, each into its own typed stage and target.

An extract holds the rows of all tables as lists of text. What a table's values
must look like is itself a table, read from the catalog, so one job checks
every row of every extract against its table's declared columns. Only tables
without a fault are loaded, side by side; a table that fails leaves the others
alone and keeps what it held before.
"""

from __future__ import annotations

import datetime as dt
import logging
import re
import zlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from loadwright.operators.catalog import AUDIT_COLUMNS, DB, primary_key_columns
from loadwright.operators.clean import stamp_audit
from loadwright.operators.contracts import CHARACTER_TYPES, PADDED_TYPES, WIDE_TYPES, ColumnSpec, TableSpec
from loadwright.operators.loads import STAGE, Warehouse, load_version, publish_load
from loadwright.session import cut_lineage, remove_folder
from loadwright.sources.catalog import Catalog

log = logging.getLogger(__name__)

TABLE = [*DB, "object_id"]
#: Why an extract isn't loaded; the first that applies is reported.
REASONS = ("unknown table", "unknown type", "field count", "type", "null key", "duplicate key")
#: Smallest and largest value of each whole-number type.
WHOLE_NUMBERS = {"bigint": (-(2**63), 2**63 - 1), "int": (-(2**31), 2**31 - 1), "smallint": (-(2**15), 2**15 - 1), "tinyint": (0, 255)}
DECIMALS = ("decimal", "numeric")
TARGET = "Target"
RESULT_SCHEMA = (
    "server_name string, database_id int, object_id bigint, source_name string, source_rows bigint, status string, "
    "reason string, detail string, target_rows bigint"
)


def table_layouts(catalog: Catalog, tables: DataFrame) -> DataFrame:
    """The declared columns of each of ``tables``, in order: names, types, limits and place in the primary key.

    Tables missing from the catalog, or without columns there, have NULLs.
    """
    kind = F.lower("kind")
    limits = [F.when(kind == name, low).alias(f"_{name}") for name, (low, _) in WHOLE_NUMBERS.items()]
    tops = [F.when(kind == name, high) for name, (_, high) in WHOLE_NUMBERS.items()]
    columns = (
        catalog.columns.join(tables, TABLE, "left_semi")
        .join(catalog.types.select(*DB, "user_type_id", F.col("name").alias("kind")), [*DB, "user_type_id"], "left")
        .join(primary_key_columns(catalog), [*TABLE, "column_id"], "left")
        .select(*TABLE, F.struct(
            "column_id", "name", kind.alias("kind"), "max_length", "precision", "scale", "key_ordinal",
            F.coalesce(*limits).alias("low"), F.coalesce(*tops).alias("high"),
            F.when(kind.isin(*CHARACTER_TYPES) & (F.col("max_length") >= 0), F.when(kind.isin(*WIDE_TYPES), F.expr("max_length div 2")).otherwise(F.col("max_length"))).alias("longest"),
        ).alias("column"))
        .groupBy(*TABLE).agg(F.sort_array(F.collect_list("column")).alias("columns"))  # as long as the table is wide
    )
    quoted = [F.replace(F.col(c), F.lit("]"), F.lit("]]")) for c in ("server_name", "database_name", "schema_name", "object_name")]
    objects = (
        catalog.objects.select(*TABLE, "schema_id", F.col("name").alias("object_name"))
        .join(catalog.schemas.select(*DB, "schema_id", F.col("name").alias("schema_name")), [*DB, "schema_id"])
        .join(catalog.databases.select(*DB, F.col("name").alias("database_name")), DB)
        .join(columns, TABLE)
    )
    named = objects.select(*TABLE, "schema_name", "object_name", "columns", F.concat(F.lit("["), F.concat_ws("].[", *quoted), F.lit("]")).alias("source_name"))
    return tables.join(named, TABLE, "left")


def _fits(value: Column, column: Column) -> Column:
    """Whether a declared column can take a text: exact plain numbers, strings up to their length, anything else as it is."""
    plain = value.rlike(r"^-?[0-9]+([.][0-9]+)?\z")
    digits, places = F.length(_digits(value)), F.length(_places(value))
    whole = plain & (places == 0) & value.substr(F.lit(1), F.instr(F.concat(value, F.lit(".")), ".") - 1).try_cast("bigint").between(column["low"], column["high"])
    exact = plain & (digits <= column["precision"] - column["scale"]) & (places <= column["scale"])
    return (
        F.when(column["low"].isNotNull(), F.coalesce(whole, F.lit(False)))
        .when(column["kind"].isin(*DECIMALS), exact)
        .otherwise(column["longest"].isNull() | (F.length(value) <= column["longest"]))
    )


def _digits(number: Column) -> Column:
    return F.regexp_extract(number, r"^-?0*([0-9]*)", 1)


def _places(number: Column) -> Column:
    return F.regexp_extract(number, r"[.]([0-9]*?)0*\z", 1)


def _key_text(value: Column, column: Column) -> Column:
    """A key value as equal ones are spelled: numbers by value, padded strings without trailing spaces."""
    number = F.concat(_digits(value), F.lit("."), _places(value))
    signed = F.concat(F.when(value.startswith("-") & (number != "."), "-").otherwise(""), number)
    return F.when(column["low"].isNotNull() | column["kind"].isin(*DECIMALS), signed).when(column["kind"].isin(*PADDED_TYPES), F.rtrim(value)).otherwise(value)


def check_extracts(extracts: DataFrame, layouts: DataFrame) -> DataFrame:
    """One row per extracted table: ``source_rows``, and the first ``fault`` with its place in :data:`REASONS`, or NULL.

    Rows are counted per key before they are counted per table, so the key of
    most rows, or a table without a key, costs no more than any other. Rows are
    dealt out by their values, so a table that holds most rows is checked by all tasks.
    """

    def fault(reason: str, detail: Column) -> Column:
        return F.struct(F.lit(REASONS.index(reason)).alias("reason"), detail.alias("detail"))

    columns, fields = F.col("columns"), F.col("fields")
    untyped = F.filter(columns, lambda c: c["kind"].isNull())
    misfits = F.filter(
        F.zip_with(fields, columns, lambda v, c: F.when(v.isNotNull() & ~_fits(v, c), F.concat(c["name"], F.lit(" can't take '"), F.left(v, F.lit(60)), F.lit("'")))),
        lambda text: text.isNotNull(),
    )
    key_columns = F.filter(F.zip_with(fields, columns, lambda v, c: F.struct(c["key_ordinal"].alias("ordinal"), _key_text(v, c).alias("value"), c["name"].alias("name"))), lambda k: k["ordinal"].isNotNull())
    checked = extracts.repartition(F.xxhash64("fields")).join(F.broadcast(layouts.select(*TABLE, "columns")), TABLE).select(
        *TABLE, "columns", "fields", F.when(columns.isNotNull() & (F.size(fields) == F.size(columns)), F.sort_array(key_columns)).alias("key"),
    )
    empty = F.filter("key", lambda k: k["value"].isNull())
    found = (
        F.when(columns.isNull(), fault("unknown table", F.lit("the catalog has no such table or no columns for it")))
        .when(F.size(untyped) > 0, fault("unknown type", F.concat(F.lit("the type of "), untyped[0]["name"], F.lit(" is gone from the catalog"))))
        .when(F.size(fields) != F.size(columns), fault("field count", F.concat(F.size(fields).cast("string"), F.lit(" values for "), F.size(columns).cast("string"), F.lit(" columns"))))
        .when(F.size(misfits) > 0, fault("type", F.get(misfits, F.lit(0))))
        .when(F.size(empty) > 0, fault("null key", F.concat(F.get(empty, F.lit(0))["name"], F.lit(" is NULL"))))
    )
    values = F.when(F.size("key") > 0, F.transform("key", lambda k: k["value"]))
    per_key = checked.select(*TABLE, values.alias("key"), found.alias("fault")).groupBy(*TABLE, "key").agg(F.count(F.lit(1)).alias("rows"), F.min("fault").alias("fault"))
    repeated = F.when(F.col("key").isNotNull() & (F.col("rows") > 1), fault("duplicate key", F.concat(F.col("rows").cast("string"), F.lit(" rows have the key "), F.concat_ws(", ", "key"))))
    return per_key.groupBy(*TABLE).agg(F.sum("rows").alias("source_rows"), F.min(F.coalesce("fault", repeated)).alias("fault"))


def _plain_name(name: str) -> str:
    """A name that any catalog takes; names that had to be changed get a checksum, so different ones stay different."""
    plain = re.sub(r"[^0-9a-z_]", "_", name.lower())
    return plain if plain == name.lower() else f"{plain}_{zlib.crc32(name.encode()):08x}"


def table_spec(table: Row) -> TableSpec:
    """Where a table of :func:`table_layouts` is loaded to, and its typed columns; types that take any text are stored as text."""
    checked = (*WHOLE_NUMBERS, *DECIMALS, *CHARACTER_TYPES)
    columns = [
        ColumnSpec(c.name, c.kind if c.kind in checked else "text", c.max_length, c.precision, c.scale, key_ordinal=c.key_ordinal)
        for c in table.columns if c.name.lower() not in [a.lower() for a in AUDIT_COLUMNS]
    ]
    return TableSpec(
        f"{_plain_name(table.server_name)}_{table.database_id}_{_plain_name(table.schema_name)}", f"{_plain_name(table.object_name)}_{table.object_id}",
        tuple(columns), table.server_name,
    )


def _in_order(number: Column) -> Column:
    """A plain number as text that sorts by value."""
    text = F.concat(F.lpad(_digits(number), 38, "0"), F.rpad(_places(number), 38, "0"))
    return F.when(number.startswith("-"), F.concat(F.lit("0"), F.translate(text, "0123456789", "9876543210"))).otherwise(F.concat(F.lit("1"), text))


def _slot(kind: str, place: int) -> str:
    return re.sub("[^a-z0-9]+", "_", f"{kind} {place}")


class TableLoad:
    """A sound table on its way into the warehouse, with the ``number`` it has in this load.

    Tables that are written together share their stored columns: the first
    ``int`` column of each is stored as ``int_0``, the second as ``int_1``.
    """

    def __init__(self, number: int, row: Row):
        self.number, self.row, self.spec = number, row, table_spec(row)
        columns = self.spec.columns
        for c in columns:
            if c.kind in DECIMALS and not 0 <= c.scale <= c.precision <= 38:
                raise ValueError(f"{c.name} can't have {c.precision} digits, {c.scale} of them decimals")
        self.types = [c.spark_type().simpleString() for c in columns]
        fields = [i for i, c in enumerate(row.columns) if c.name.lower() not in [a.lower() for a in AUDIT_COLUMNS]]
        by_type = sorted(range(len(columns)), key=lambda i: self.types[i])
        self.fields = [fields[i] for i in by_type]
        self.pads = [columns[i].limit if columns[i].kind in PADDED_TYPES else None for i in by_type]
        keyed = sorted((c.key_ordinal, by_type.index(i), c.kind in (*WHOLE_NUMBERS, *DECIMALS)) for i, c in enumerate(columns) if c.key_ordinal is not None)
        self.key = [(place, number) for _, place, number in keyed]

    def columns(self) -> list[tuple[str, str]]:
        """Each stored column and its name in the table."""
        slots = [_slot(kind, self.types[:i].count(kind)) for i, kind in enumerate(self.types)]
        return [*zip(slots, self.spec.column_names), *((a, a) for a in AUDIT_COLUMNS)]


def typed_rows(extracts: DataFrame, loads: list[TableLoad]) -> DataFrame:
    """The rows of all ``loads`` as typed columns, with the number of their ``table``.

    They lie in key order, dealt out evenly: a large table is cut into key
    ranges, and small ones lie together.
    """
    most: dict[str, int] = {}
    for load in loads:
        most |= {kind: max(most.get(kind, 0), load.types.count(kind)) for kind in load.types}
    kinds = sorted(most)
    numbers = extracts.sparkSession.createDataFrame(
        [
            (*(load.row[c] for c in TABLE), load.number, load.fields, load.pads, load.key, [sum(t < kind for t in load.types) for kind in kinds] + [len(load.types)])
            for load in loads
        ],
        "server_name string, database_id int, object_id bigint, table int, places array<int>, pads array<int>, keyed array<struct<place:int,number:boolean>>, starts array<int>",
    )
    values = F.zip_with("places", "pads", lambda i, pad: F.when(pad.isNull(), F.get("fields", i)).otherwise(F.rpad(F.get("fields", i), pad, F.lit(" "))))
    key = F.transform("keyed", lambda k: F.when(k["number"], _in_order(F.get("values", k["place"]))).otherwise(F.get("values", k["place"])))
    rows = extracts.join(F.broadcast(numbers), TABLE).select("table", "starts", "keyed", values.alias("values"))
    rows = rows.select("table", "starts", "values", key.alias("key"), F.xxhash64("values").alias("spread"))
    rows = rows.repartitionByRange("table", "key", "spread").sortWithinPartitions("table", "key")

    columns = []
    for i, kind in enumerate(kinds):
        for k in range(most[kind]):
            place = F.get("starts", F.lit(i)) + k
            value = F.when(place < F.get("starts", F.lit(i + 1)), F.get("values", place))
            whole = kind in ("smallint", "int", "bigint")  # their decimals are zeros here
            columns.append((F.substring_index(value, ".", 1) if whole else value).cast(kind).alias(_slot(kind, k)))
    return rows.select("table", *columns)


def _copied_rows(wh: Warehouse, path: str, loads: list[TableLoad]) -> DataFrame:
    """The stored rows of ``loads``, in their order."""
    rows = wh.spark.read.parquet(path).where(F.col("table").isin([load.number for load in loads]))
    order = ["table", "_file", "_row"]
    placed = rows.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).drop("_file", "_row")


def _write_tables(rows: DataFrame, path: str, loads: list[TableLoad]) -> None:
    """Write each table's rows to a folder of its own below ``path``, all in one job, and check that they arrived."""
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").partitionBy("table").parquet(path)
    counts = dict(rows.sparkSession.read.schema(rows.schema).parquet(path).groupBy("table").count().collect())
    short = [load.row.source_name for load in loads if counts.get(load.number) != load.row.source_rows]
    if short:
        raise RuntimeError(f"rows are missing from {', '.join(short)}")


def nightly_load(catalog: Catalog, extracts: DataFrame, wh: Warehouse, load_time: dt.datetime, parallel_tables: int = 8) -> DataFrame:
    """Check and load every table of ``extracts`` (``server_name, database_id, object_id, fields``).

    ``fields`` are a row's values as text, one per declared column. A sound table
    replaces its stage, stamped with ``load_time``, and then its target, each all
    or nothing. Another is left as it was, and the reason is returned and logged.
    Copies that this ``wh`` wrote before and that no table shows any more are
    deleted. After a stop, a rerun with the same ``load_time`` loads the tables
    whose targets aren't done.

    All tables are written by the same few jobs; only their entries in the
    catalog are made one by one. The plan needs memory on the driver for the
    tables' column lists only.
    """
    version = load_version(load_time)
    tables = cut_lineage(table_layouts(catalog, extracts.select(*TABLE).distinct()))
    outcome = tables.join(check_extracts(extracts, tables), TABLE).collect()
    errors: dict[int, str] = {}
    loaded: dict[int, int] = {}

    def each(do: Callable[[int], object], numbers: list[int]) -> list:
        """What ``do`` gives for tables side by side, without those for which it fails."""

        def attempt(number: int) -> object:
            try:
                return do(number)
            except Exception as error:
                errors[number] = f"{type(error).__name__}: {error}"

        with ThreadPoolExecutor(parallel_tables) as pool:
            return [found for found in pool.map(attempt, numbers) if found is not None]

    def pending(number: int) -> TableLoad | None:
        load = TableLoad(number, outcome[number])
        if wh.current_version(load.spec.schema, load.spec.name) != version:
            return load
        loaded[number] = wh.row_count(load.spec.schema, load.spec.name)
        return None

    def written(rows: Callable[[list[TableLoad]], DataFrame], layer: str, loads: list[TableLoad]) -> list[tuple[str, list[TableLoad]]]:
        """Folders with the tables in each. If tables can't be written together, halves are tried, so that one holds up no other."""
        if not loads:
            return []
        path = wh.new_shared_path(layer, version)
        try:
            _write_tables(rows(loads), path, loads)
            return [(path, loads)]
        except Exception as error:
            remove_folder(wh.spark, path)
            if len(loads) == 1:
                errors[loads[0].number] = f"{type(error).__name__}: {error}"
                return []
            half = len(loads) // 2
            return written(rows, layer, loads[:half]) + written(rows, layer, loads[half:])

    def publish(path: str, loads: list[TableLoad], place: Callable[[TableSpec], tuple[str, str]]) -> list[TableLoad]:
        """Show the tables' new rows, each table's in one catalog update."""
        by_number = {load.number: load for load in loads}

        def one(number: int) -> TableLoad:
            load, folder = by_number[number], f"{path}/table={number}"
            wh.written.append((*place(load.spec), folder))
            wh.publish(*place(load.spec), folder, version, load.row.source_rows, load.columns())
            return load

        return each(one, list(by_number))

    def reshaped(load: TableLoad) -> bool:
        """Whether the target exists with other columns, which it keeps."""
        target, stage = (load.spec.schema, load.spec.name), (STAGE, load.spec.stage_name)
        return wh.exists(*target) and wh.read(*target).dtypes != wh.read(*stage).dtypes

    def publish_reshaped(number: int) -> None:
        spec = table_spec(outcome[number])
        loaded[number] = publish_load(wh.read(STAGE, spec.stage_name), wh, spec.schema, spec.name, spec.key, version=version).row_count

    good = [number for number, row in enumerate(outcome) if row.fault is None]
    for path, loads in written(lambda some: stamp_audit(typed_rows(extracts, some), load_time), STAGE, each(pending, good)):
        staged = {load.number: load for load in publish(path, loads, lambda spec: (STAGE, spec.stage_name))}
        other = each(lambda number: number if reshaped(staged[number]) else None, list(staged))
        alike = [load for number, load in staged.items() if number not in other and number not in errors]
        for copy, copied in written(lambda some: _copied_rows(wh, path, some), TARGET, alike):
            loaded |= {load.number: load.row.source_rows for load in publish(copy, copied, lambda spec: (spec.schema, spec.name))}
        each(publish_reshaped, other)
    wh.drop_superseded()

    results = []
    for number, row in enumerate(outcome):
        reason = REASONS[row.fault.reason] if row.fault else "load error" if number in errors else None
        detail = row.fault.detail if row.fault else errors.get(number)
        if reason:
            log.error("%s isn't loaded: %s, %s", row.source_name or tuple(row[c] for c in TABLE), reason, detail)
        results.append((*(row[c] for c in TABLE), row.source_name, row.source_rows, "failed" if reason else "loaded", reason, detail, loaded.get(number, 0)))
    return wh.spark.createDataFrame(results, RESULT_SCHEMA)
