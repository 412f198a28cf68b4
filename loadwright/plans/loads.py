"""Load jobs for the general-ledger extract ``journal_lines``.

The declared target of ``journal_lines`` is ``gl.journal_lines`` in the
``Finance`` database of server ``ERPSQL01``, read from the catalog snapshot.
``journal_lines_target`` is what the previous load left in the target.
Jobs that write create a fresh warehouse below the session's shared folder
(see :func:`loadwright.session.fresh_folder`) and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from loadwright.operators import clean, contracts, history, loads, nightly, replicate
from loadwright.session import fresh_folder
from loadwright.sources import load_catalog, read_table
from loadwright.sources import read_source as scan_source

SOURCE_SERVER = "ERPSQL01"
SOURCE_DATABASE = "Finance"
SOURCE_SCHEMA = "gl"
SOURCE_TABLE = "journal_lines"

# Load time used by the jobs below, as the nightly run would stamp it.
LOAD_TIME = dt.datetime(2026, 12, 31, 3, 4, 5, 678912)
# Load time of the ledger's history, after the load that left the previous target.
HISTORY_TIME = dt.datetime(2026, 12, 31, 2, 15)


def journal_spec(spark: SparkSession, tables: str) -> contracts.TableSpec:
    """Declared columns and key of ``gl.journal_lines`` from the catalog snapshot."""
    return contracts.table_spec(
        load_catalog(spark, tables), SOURCE_SCHEMA, SOURCE_TABLE, SOURCE_SERVER, SOURCE_DATABASE
    )


def new_warehouse(spark: SparkSession) -> loads.Warehouse:
    """A warehouse of its own for one job run, isolated in the catalog by a name prefix."""
    return loads.Warehouse(spark, fresh_folder(spark, "warehouse"), database_prefix=f"lw{uuid.uuid4().hex[:8]}_")


def _source(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "journal_lines")


def _target(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "journal_lines_target")


def business_columns(spark: SparkSession, tables: str) -> DataFrame:
    """The loaded target without its audit columns."""
    return clean.business_columns(_target(spark, tables))


def stamp_audit(spark: SparkSession, tables: str) -> DataFrame:
    """The raw extract with load-time audit columns appended."""
    return clean.stamp_audit(_source(spark, tables), LOAD_TIME)


def conform_types(spark: SparkSession, tables: str) -> DataFrame:
    """The raw extract cast to its declared types, with the columns that did not fit."""
    return contracts.conform_types(_source(spark, tables), journal_spec(spark, tables))


def null_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Raw rows with a NULL key part."""
    return contracts.null_violations(_source(spark, tables), journal_spec(spark, tables))


def key_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Keys of the raw extract that are NULL or repeated."""
    return contracts.key_violations(_source(spark, tables), journal_spec(spark, tables).key)


def null_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Declared nullability against the NULLs in the raw extract."""
    return contracts.null_profile(_source(spark, tables), journal_spec(spark, tables))


def load_validation_report(spark: SparkSession, tables: str) -> DataFrame:
    """Why a staged load of the raw extract would fail."""
    return contracts.load_validation_report(_source(spark, tables), journal_spec(spark, tables))


def read_source(spark: SparkSession, tables: str) -> DataFrame:
    """The raw extract, whole and as stored."""
    return scan_source(spark, f"{tables.rstrip('/')}/journal_lines.parquet")


def full_load(spark: SparkSession, tables: str) -> DataFrame:
    """Load the previous target's rows into a new ``gl.journal_lines`` and read it back."""
    wh = new_warehouse(spark)
    return loads.full_load(_target(spark, tables), wh, SOURCE_SCHEMA, SOURCE_TABLE)


def checked_load(spark: SparkSession, tables: str) -> DataFrame:
    """Checked load of the raw extract into ``gl.journal_lines``: outcome and violation counts."""
    spec = journal_spec(spark, tables)
    result = loads.checked_load(_source(spark, tables), spec, new_warehouse(spark), raise_on_failure=False)
    return spark.createDataFrame([result.checked_row()], loads.CHECKED_SCHEMA)


def stage_load(spark: SparkSession, tables: str) -> DataFrame:
    """Stage load of the raw extract: outcome and stage rows afterwards."""
    spec = journal_spec(spark, tables)
    result = loads.stage_load(_source(spark, tables), spec, new_warehouse(spark), LOAD_TIME, raise_on_failure=False)
    return loads.results_frame(spark, [result])


def publish_load(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the loaded rows (standing in for the stage) to a new target and read it back."""
    wh = new_warehouse(spark)
    spec = journal_spec(spark, tables)
    loads.publish_load(_target(spark, tables), wh, SOURCE_SCHEMA, SOURCE_TABLE, spec.key)
    return wh.read(SOURCE_SCHEMA, SOURCE_TABLE)


def preview_load(spark: SparkSession, tables: str) -> DataFrame:
    """Dry run of loading the raw extract over the current target."""
    return loads.preview_load(_source(spark, tables), _target(spark, tables), journal_spec(spark, tables))


def write_keyed(spark: SparkSession, tables: str) -> DataFrame:
    """The loaded target rewritten clustered by its key, read back in key order."""
    spec = journal_spec(spark, tables)
    return loads.write_keyed(_target(spark, tables), fresh_folder(spark, "keyed"), spec.key)


def replicate_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Stage and publish every catalog table that has source rows (here the ledger extract)."""
    wh = new_warehouse(spark)
    wh.adopt(SOURCE_SCHEMA, SOURCE_TABLE, f"{tables.rstrip('/')}/journal_lines_target.parquet")
    sources = {(SOURCE_SERVER, SOURCE_DATABASE, SOURCE_SCHEMA, SOURCE_TABLE): _source(spark, tables)}
    return replicate.replicate_tables(load_catalog(spark, tables), sources, wh, load_time=LOAD_TIME)


def nightly_load(spark: SparkSession, tables: str) -> DataFrame:
    """Load the extracts of all tables into their stages and targets: what loaded, and why the rest didn't."""
    return nightly.nightly_load(load_catalog(spark, tables), read_table(spark, tables, "table_extracts"), new_warehouse(spark), LOAD_TIME)


def history_load(spark: SparkSession, tables: str) -> DataFrame:
    """All versions of the ledger's rows after loading the raw extract over the previous target."""
    spec, wh = journal_spec(spark, tables), new_warehouse(spark)
    target = _target(spark, tables)
    history.start_history(target, target["CreateETLDate"], spec, wh)
    return history.history_load(_source(spark, tables), spec, wh, HISTORY_TIME)


def quarantine_load(spark: SparkSession, tables: str) -> DataFrame:
    """Stage the good rows of the raw extract and return the quarantined ones."""
    spec = journal_spec(spark, tables)
    return loads.quarantine_load(_source(spark, tables), spec, new_warehouse(spark), LOAD_TIME)


def load_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Row and key counts of the raw extract against the loaded target."""
    spec = journal_spec(spark, tables)
    return loads.load_reconciliation(_source(spark, tables), _target(spark, tables), spec.key)


def source_target_diff(spark: SparkSession, tables: str) -> DataFrame:
    """What a reload of the raw extract would change in the target, per key."""
    return loads.source_target_diff(_source(spark, tables), _target(spark, tables), journal_spec(spark, tables))


def trim_columns(spark: SparkSession, tables: str) -> DataFrame:
    """The message log with every string column trimmed."""
    return clean.trim_columns(read_table(spark, tables, "event_messages"))


def padded_value_report(spark: SparkSession, tables: str) -> DataFrame:
    """Padded and blank values per string column of the message log."""
    return clean.padded_value_report(read_table(spark, tables, "event_messages"))


# DuckDB statements stating the same results for the ledger extract, whose
# declared types are: posted_at datetime2(3), amount decimal(18,2), quantity
# numeric(9,0), account_code char(3), description varchar(50), counterparty
# nvarchar(50), cost_center nchar(10), memo nvarchar(max), attachment_hash
# varbinary(16); key (journal_id, line_no).
_FITS = {
    "amount": "(amount IS NULL OR TRY_CAST(amount AS DECIMAL(18,2)) IS NOT NULL)",
    "quantity": "(quantity IS NULL OR TRY_CAST(quantity AS DECIMAL(9,0)) IS NOT NULL)",
    "account_code": "(account_code IS NULL OR length(account_code) <= 3)",
    "description": "(description IS NULL OR length(description) <= 50)",
    "counterparty": "(counterparty IS NULL OR length(counterparty) <= 50)",
    "cost_center": "(cost_center IS NULL OR length(cost_center) <= 10)",
    "attachment_hash": "(attachment_hash IS NULL OR octet_length(attachment_hash) <= 16)",
}
_VIOLATIONS = (
    "list_filter(["
    + ", ".join(f"CASE WHEN NOT {f} THEN '{c}' END" for c, f in _FITS.items())
    + "], lambda x: x IS NOT NULL)"
)
_ANY_TYPE_VIOLATION = "(" + " OR ".join(f"NOT {f}" for f in _FITS.values()) + ")"
_NULL_KEY = "(journal_id IS NULL OR line_no IS NULL)"
_CONFORMED = f"""
    journal_id, line_no, date_trunc('millisecond', posted_at) AS posted_at,
    TRY_CAST(amount AS DECIMAL(18,2)) AS amount, TRY_CAST(quantity AS DECIMAL(9,0)) AS quantity,
    CASE WHEN {_FITS['account_code']} THEN rpad(account_code, 3, ' ') END AS account_code,
    CASE WHEN {_FITS['description']} THEN description END AS description,
    CASE WHEN {_FITS['counterparty']} THEN counterparty END AS counterparty,
    CASE WHEN {_FITS['cost_center']} THEN rpad(cost_center, 10, ' ') END AS cost_center,
    memo,
    CASE WHEN {_FITS['attachment_hash']} THEN attachment_hash END AS attachment_hash,
    is_reversal"""
_KEY_GROUPS = "kg AS (SELECT journal_id, line_no, count(*) AS n FROM journal_lines GROUP BY ALL)"
_KEY_VIOLATION_ROWS = f"(WITH {_KEY_GROUPS} SELECT coalesce(sum(n), 0) FROM kg WHERE n > 1 OR {_NULL_KEY})"
_STRING_COLUMNS = ["event_name", "package_name", "message_source_name", "execution_path", "message"]
_TRIM = "trim({c}, chr(9) || chr(10) || chr(13) || ' ')"

BUSINESS_COLUMNS_SQL = "SELECT * EXCLUDE (CreateETLDate, CreateETLKey) FROM journal_lines_target"

STAMP_AUDIT_SQL = """
SELECT *, TIMESTAMP '2026-12-31 03:04:05.678' AS CreateETLDate, CAST(20261231 AS BIGINT) AS CreateETLKey
FROM journal_lines
"""

CONFORM_TYPES_SQL = f"SELECT {_CONFORMED}, {_VIOLATIONS} AS violations FROM journal_lines"

NULL_VIOLATIONS_SQL = f"""
SELECT *, list_filter([CASE WHEN journal_id IS NULL THEN 'journal_id' END,
                       CASE WHEN line_no IS NULL THEN 'line_no' END], lambda x: x IS NOT NULL) AS null_columns
FROM journal_lines WHERE {_NULL_KEY}
"""

KEY_VIOLATIONS_SQL = f"""
WITH {_KEY_GROUPS},
d AS (SELECT journal_id, line_no, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM journal_lines) GROUP BY ALL)
SELECT kg.journal_id, kg.line_no, kg.n AS rows, d.distinct_rows
FROM kg JOIN d ON kg.journal_id IS NOT DISTINCT FROM d.journal_id AND kg.line_no IS NOT DISTINCT FROM d.line_no
WHERE kg.n > 1 OR kg.journal_id IS NULL OR kg.line_no IS NULL
"""

_PROFILE_COLUMNS = [
    ("journal_id", False, True), ("line_no", False, True), ("posted_at", True, False), ("amount", True, False),
    ("quantity", True, False), ("account_code", True, False), ("description", True, False),
    ("counterparty", True, False), ("cost_center", True, False), ("memo", True, False),
    ("attachment_hash", True, False), ("is_reversal", True, False),
]
NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {str(n).lower()} AS declared_nullable, {str(k).lower()} AS is_key, "
    f"count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"(count(*) FILTER (WHERE {c} IS NULL) > 0 AND ({str(k).lower()} OR NOT {str(n).lower()})) AS violates "
    f"FROM journal_lines"
    for c, n, k in _PROFILE_COLUMNS
)

LOAD_VALIDATION_REPORT_SQL = (
    "SELECT * FROM ("
    + "\nUNION ALL\n".join(
        f"SELECT 'type' AS \"check\", '{c}' AS column_name, count(*) FILTER (WHERE NOT {f}) AS violating_rows FROM journal_lines"
        for c, f in _FITS.items()
    )
    + "\nUNION ALL\nSELECT 'null', 'journal_id', count(*) FILTER (WHERE journal_id IS NULL) FROM journal_lines"
    + "\nUNION ALL\nSELECT 'null', 'line_no', count(*) FILTER (WHERE line_no IS NULL) FROM journal_lines"
    + f"\nUNION ALL\nSELECT 'key', 'journal_id,line_no', {_KEY_VIOLATION_ROWS}"
    + ") WHERE violating_rows > 0"
)

READ_SOURCE_SQL = "SELECT * FROM journal_lines"

FULL_LOAD_SQL = "SELECT * FROM journal_lines_target"

PUBLISH_LOAD_SQL = "SELECT * FROM journal_lines_target"

CHECKED_LOAD_SQL = f"""
WITH c AS (
    SELECT count(*) FILTER (WHERE {_ANY_TYPE_VIOLATION}) AS t, count(*) FILTER (WHERE {_NULL_KEY}) AS n,
           {_KEY_VIOLATION_ROWS} AS k, count(*) AS rows
    FROM journal_lines)
SELECT 'gl.journal_lines' AS table_name,
       CASE WHEN t + n + k = 0 THEN 'loaded' ELSE 'failed' END AS status,
       CASE WHEN t + n + k = 0 THEN rows ELSE 0 END AS row_count,
       t AS type_violations, n AS null_violations, k AS key_violations
FROM c
"""

STAGE_LOAD_SQL = f"""
WITH c AS (
    SELECT count(*) FILTER (WHERE {_ANY_TYPE_VIOLATION} OR {_NULL_KEY}) AS bad, {_KEY_VIOLATION_ROWS} AS k,
           count(*) AS rows
    FROM journal_lines)
SELECT 'Stage.gl_journal_lines' AS table_name, 'stage' AS layer,
       CASE WHEN bad + k = 0 THEN 'loaded' ELSE 'failed' END AS status,
       CASE WHEN bad + k = 0 THEN rows ELSE 0 END AS row_count
FROM c
"""

REPLICATE_TABLES_SQL = f"""
WITH c AS (
    SELECT count(*) FILTER (WHERE {_ANY_TYPE_VIOLATION} OR {_NULL_KEY}) AS bad, {_KEY_VIOLATION_ROWS} AS k,
           count(*) AS rows
    FROM journal_lines)
SELECT 'Stage.gl_journal_lines' AS table_name, 'stage' AS layer,
       CASE WHEN bad + k = 0 THEN 'loaded' ELSE 'failed' END AS status,
       CASE WHEN bad + k = 0 THEN rows ELSE 0 END AS row_count
FROM c
UNION ALL
SELECT 'gl.journal_lines', 'target',
       CASE WHEN bad + k = 0 THEN 'loaded' ELSE 'skipped' END,
       CASE WHEN bad + k = 0 THEN rows ELSE (SELECT count(*) FROM journal_lines_target) END
FROM c
"""

PREVIEW_LOAD_SQL = f"""
SELECT 'gl.journal_lines' AS table_name, count(*) AS rows_to_load,
       (SELECT count(*) FROM journal_lines_target) AS rows_replaced,
       count(*) FILTER (WHERE {_ANY_TYPE_VIOLATION}) AS type_violations,
       count(*) FILTER (WHERE {_NULL_KEY}) AS null_violations,
       {_KEY_VIOLATION_ROWS} AS key_violations
FROM journal_lines
"""

WRITE_KEYED_SQL = "SELECT * FROM journal_lines_target ORDER BY journal_id NULLS FIRST, line_no NULLS FIRST"

QUARANTINE_LOAD_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM journal_lines),
dup AS (SELECT journal_id, line_no FROM d WHERE NOT {_NULL_KEY} GROUP BY ALL HAVING count(*) > 1),
r AS (
    SELECT d.*, CASE WHEN {_ANY_TYPE_VIOLATION} THEN 'type'
                     WHEN d.journal_id IS NULL OR d.line_no IS NULL THEN 'null_key'
                     WHEN dup.journal_id IS NOT NULL THEN 'duplicate_key' END AS reason
    FROM d LEFT JOIN dup ON dup.journal_id = d.journal_id AND dup.line_no = d.line_no)
SELECT * FROM r WHERE reason IS NOT NULL
"""

_BUSINESS = [
    "journal_id", "line_no", "posted_at", "amount", "quantity", "account_code", "description", "counterparty", "cost_center", "memo", "attachment_hash", "is_reversal",
]
_SAME_ROW = " AND ".join(f"o.{c} IS NOT DISTINCT FROM n.{c}" for c in _BUSINESS)
HISTORY_LOAD_SQL = f"""
WITH bad AS ({QUARANTINE_LOAD_SQL}),
held AS (SELECT DISTINCT journal_id, line_no FROM bad WHERE NOT {_NULL_KEY}),
n AS (SELECT {_CONFORMED} FROM (SELECT DISTINCT * FROM journal_lines) d ANTI JOIN held USING (journal_id, line_no) WHERE NOT {_NULL_KEY}),
o AS (SELECT * FROM journal_lines_target),
kept AS (SELECT o.* FROM o SEMI JOIN held USING (journal_id, line_no) UNION ALL SELECT o.* FROM o SEMI JOIN n ON {_SAME_ROW})
SELECT {", ".join(_BUSINESS)}, CreateETLDate AS valid_from, NULL::TIMESTAMP AS valid_to FROM kept
UNION ALL
SELECT {", ".join(_BUSINESS)}, CreateETLDate, TIMESTAMP '2026-12-31 02:15:00' FROM o ANTI JOIN kept USING (journal_id, line_no)
UNION ALL
SELECT *, TIMESTAMP '2026-12-31 02:15:00', NULL FROM n WHERE NOT EXISTS (FROM o WHERE {_SAME_ROW})
"""

LOAD_RECONCILIATION_SQL = """
WITH s AS (SELECT DISTINCT journal_id, line_no FROM journal_lines WHERE journal_id IS NOT NULL AND line_no IS NOT NULL),
t AS (SELECT DISTINCT journal_id, line_no FROM journal_lines_target WHERE journal_id IS NOT NULL AND line_no IS NOT NULL)
SELECT (SELECT count(*) FROM journal_lines) AS source_rows,
       (SELECT count(*) FROM journal_lines_target) AS target_rows,
       (SELECT count(*) FROM s) AS source_keys,
       (SELECT count(*) FROM t) AS target_keys,
       (SELECT count(*) FROM journal_lines WHERE journal_id IS NULL OR line_no IS NULL) AS source_null_keys,
       (SELECT count(*) FROM s ANTI JOIN t USING (journal_id, line_no)) AS keys_only_in_source,
       (SELECT count(*) FROM t ANTI JOIN s USING (journal_id, line_no)) AS keys_only_in_target,
       (SELECT count(*) FROM s SEMI JOIN t USING (journal_id, line_no)) AS keys_in_both
"""

SOURCE_TARGET_DIFF_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM journal_lines WHERE journal_id IS NOT NULL AND line_no IS NOT NULL),
sc AS (SELECT {_CONFORMED} FROM s),
ns AS (SELECT journal_id, line_no, count(*) AS n FROM sc GROUP BY ALL),
t AS (SELECT * EXCLUDE (CreateETLDate, CreateETLKey) FROM journal_lines_target)
SELECT coalesce(ns.journal_id, t.journal_id) AS journal_id, coalesce(ns.line_no, t.line_no) AS line_no,
       CASE WHEN ns.n > 1 THEN 'conflict' WHEN t.journal_id IS NULL THEN 'insert'
            WHEN ns.journal_id IS NULL THEN 'delete' ELSE 'update' END AS change
FROM ns FULL JOIN t ON ns.journal_id = t.journal_id AND ns.line_no = t.line_no
WHERE ns.n > 1 OR t.journal_id IS NULL OR ns.journal_id IS NULL
   OR EXISTS (SELECT 1 FROM sc WHERE sc.journal_id = t.journal_id AND sc.line_no = t.line_no
              AND (sc.posted_at, sc.amount, sc.quantity, sc.account_code, sc.description, sc.counterparty,
                   sc.cost_center, sc.memo, sc.attachment_hash, sc.is_reversal)
              IS DISTINCT FROM (t.posted_at, t.amount, t.quantity, t.account_code, t.description, t.counterparty,
                   t.cost_center, t.memo, t.attachment_hash, t.is_reversal))
"""

TRIM_COLUMNS_SQL = (
    "SELECT event_message_id, operation_id, message_time, message_type, message_source_type, "
    + ", ".join(f"{_TRIM.format(c=c)} AS {c}" for c in _STRING_COLUMNS)
    + " FROM event_messages"
)

PADDED_VALUE_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS non_null, "
    f"count(*) FILTER (WHERE {_TRIM.format(c=c)} <> {c}) AS padded, "
    f"count(*) FILTER (WHERE {_TRIM.format(c=c)} = '') AS blank, max(length({c})) AS max_length FROM event_messages"
    for c in _STRING_COLUMNS
)
