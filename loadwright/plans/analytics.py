"""Run and message analytics jobs over ``executions`` and ``event_messages``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadwright.operators import change_points, diagnosis
from loadwright.operators import messages as msg
from loadwright.operators import run_analytics as ra
from loadwright.plans.clock import log_clock
from loadwright.sources import read_table

# DuckDB building blocks for the test statements below.
_KEYED = """k AS (
    SELECT *, lower(rtrim(folder_name, ' ')) AS fk, lower(rtrim(project_name, ' ')) AS pk,
           lower(rtrim(package_name, ' ')) AS nk
    FROM executions)"""
_NAMES = """names AS (
    SELECT fk, pk, nk, arg_max(folder_name, execution_id) AS folder_name,
           arg_max(project_name, execution_id) AS project_name,
           arg_max(package_name, execution_id) AS package_name
    FROM k GROUP BY fk, pk, nk)"""
_CLOCK = "clock AS (SELECT greatest(max(start_time), max(end_time)) AS t FROM executions)"
_UNIQUE = "m AS (SELECT DISTINCT ON (event_message_id) * FROM event_messages)"
_SECONDS = "(epoch_us(end_time) - epoch_us(start_time)) / 1e6"

PACKAGE_RUN_SUMMARY_SQL = f"""
WITH {_KEYED}, {_NAMES}
SELECT n.folder_name, n.project_name, n.package_name,
       count(*) AS runs,
       count(*) FILTER (WHERE status = 7) AS succeeded,
       count(*) FILTER (WHERE status = 4) AS failed,
       count(*) FILTER (WHERE status IS NULL OR status NOT IN (4, 7)) AS other,
       min(start_time) AS first_start, max(end_time) AS last_end,
       CASE WHEN count(*) FILTER (WHERE status IN (4, 7)) > 0
            THEN (count(*) FILTER (WHERE status = 7))::DOUBLE / count(*) FILTER (WHERE status IN (4, 7)) END AS success_rate
FROM k JOIN names n USING (fk, pk, nk)
GROUP BY fk, pk, nk, n.folder_name, n.project_name, n.package_name
"""

PACKAGE_DURATION_STATS_SQL = f"""
WITH {_KEYED}, {_NAMES},
d AS (SELECT fk, pk, nk, {_SECONDS} AS s FROM k
      WHERE status = 7 AND start_time IS NOT NULL AND end_time IS NOT NULL AND end_time >= start_time)
SELECT n.folder_name, n.project_name, n.package_name, count(*) AS runs, avg(s) AS mean_s,
       min(s) AS min_s, max(s) AS max_s, quantile_cont(s, 0.5) AS median_s, quantile_cont(s, 0.95) AS p95_s
FROM d JOIN names n USING (fk, pk, nk)
GROUP BY fk, pk, nk, n.folder_name, n.project_name, n.package_name
"""

DAILY_STATUS_COUNTS_SQL = """
SELECT CAST(start_time AS DATE) AS day, status, count(*) AS runs
FROM executions WHERE start_time IS NOT NULL GROUP BY 1, 2
"""

FAILURE_STREAKS_SQL = f"""
WITH {_KEYED}, {_NAMES},
p AS (SELECT fk, pk, nk, arg_max(status, execution_id) AS last_status,
             max(CASE WHEN status IS DISTINCT FROM 4 THEN execution_id END) AS last_other,
             coalesce(max(CASE WHEN status = 7 THEN execution_id END), 0) AS ls
      FROM k GROUP BY fk, pk, nk)
SELECT n.folder_name, n.project_name, n.package_name, count(*) AS consecutive_failures,
       min(k.execution_id) AS streak_start_exec_id, p.ls AS last_success_exec_id
FROM p JOIN k USING (fk, pk, nk) JOIN names n USING (fk, pk, nk)
WHERE p.last_status = 4 AND (p.last_other IS NULL OR k.execution_id > p.last_other)
GROUP BY fk, pk, nk, n.folder_name, n.project_name, n.package_name, p.ls
"""

RECOVERY_TIMES_SQL = f"""
WITH {_KEYED}, {_NAMES},
w AS (SELECT *, lag(status) OVER (PARTITION BY fk, pk, nk ORDER BY execution_id) AS prev FROM k),
spells AS (SELECT * FROM w WHERE status = 4 AND (prev IS NULL OR prev <> 4)),
rec AS (SELECT s.execution_id AS fid, min(x.execution_id) AS rid
        FROM spells s LEFT JOIN k x
          ON x.fk = s.fk AND x.pk = s.pk AND x.nk = s.nk AND x.status = 7 AND x.execution_id > s.execution_id
        GROUP BY s.execution_id)
SELECT n.folder_name, n.project_name, n.package_name, s.execution_id AS failed_exec_id,
       r.rid AS recovered_exec_id,
       date_diff('minute', date_trunc('minute', s.end_time), date_trunc('minute', e.end_time)) AS minutes_to_recover
FROM spells s JOIN rec r ON r.fid = s.execution_id JOIN names n USING (fk, pk, nk)
LEFT JOIN executions e ON e.execution_id = r.rid
"""

STUCK_RUNS_SQL = f"""
WITH {_CLOCK}
SELECT execution_id, folder_name, project_name, package_name, status, start_time,
       (epoch_us(clock.t) - epoch_us(start_time)) / 3.6e9 AS hours_running
FROM executions, clock
WHERE status IN (2, 8) AND end_time IS NULL AND start_time IS NOT NULL
  AND (epoch_us(clock.t) - epoch_us(start_time)) / 3.6e9 >= 12
"""

LONG_RUNNING_RUNS_SQL = f"""
WITH {_KEYED},
d AS (SELECT *, {_SECONDS} AS dur FROM k
      WHERE start_time IS NOT NULL AND end_time IS NOT NULL AND end_time >= start_time),
med AS (SELECT fk, pk, nk, quantile_cont(dur, 0.5) AS m FROM d WHERE status = 7
        GROUP BY fk, pk, nk HAVING count(*) >= 5)
SELECT d.execution_id, d.package_name, d.status, d.dur AS duration_s, med.m AS package_median_s,
       d.dur / med.m AS ratio
FROM d JOIN med USING (fk, pk, nk) WHERE d.dur > 3 * med.m
"""

PEAK_CONCURRENT_RUNS_SQL = f"""
WITH {_CLOCK},
v AS (SELECT server_name, start_time AS s, coalesce(end_time, clock.t) AS e FROM executions, clock
      WHERE start_time IS NOT NULL AND coalesce(end_time, clock.t) >= start_time),
starts AS (SELECT DISTINCT server_name, s AS t FROM v),
cnt AS (SELECT a.server_name, a.t, count(*) AS n FROM starts a JOIN v b
          ON b.server_name IS NOT DISTINCT FROM a.server_name AND b.s <= a.t AND b.e > a.t
        GROUP BY a.server_name, a.t),
ranked AS (SELECT *, row_number() OVER (PARTITION BY server_name ORDER BY n DESC, t) AS rn FROM cnt)
SELECT server_name, n AS peak, t AS peak_at FROM ranked WHERE rn = 1
"""

MESSAGES_PER_RUN_SQL = f"""
WITH {_UNIQUE},
a AS (SELECT operation_id, count(*) AS messages,
             count(*) FILTER (WHERE lower(rtrim(event_name, ' ')) = 'onerror') AS errors,
             count(*) FILTER (WHERE lower(rtrim(event_name, ' ')) = 'onwarning') AS warnings,
             min(message_time) AS first_message_time, max(message_time) AS last_message_time
      FROM m GROUP BY operation_id)
SELECT e.execution_id, e.package_name, coalesce(a.messages, 0) AS messages,
       coalesce(a.errors, 0) AS errors, coalesce(a.warnings, 0) AS warnings,
       a.first_message_time, a.last_message_time
FROM executions e LEFT JOIN a ON a.operation_id = e.execution_id
"""

ORPHAN_MESSAGES_SQL = f"""
WITH {_UNIQUE}
SELECT operation_id, count(*) AS messages,
       count(*) FILTER (WHERE lower(rtrim(event_name, ' ')) = 'onerror') AS errors,
       min(message_time) AS first_message_time, max(message_time) AS last_message_time
FROM m WHERE operation_id NOT IN (SELECT execution_id FROM executions)
GROUP BY operation_id
"""

# Message signature in DuckDB: trimmed, first line, digit runs as '#', lower case.
SIGNATURE_SQL = (
    "lower(regexp_replace(regexp_extract(trim(message, chr(9) || chr(10) || chr(13) || ' '), "
    "'^[^\\r\\n]*'), '[0-9]+', '#', 'g'))"
)

TOP_ERROR_MESSAGES_SQL = f"""
WITH {_UNIQUE},
e AS (SELECT *, {SIGNATURE_SQL} AS signature FROM m
      WHERE lower(rtrim(event_name, ' ')) IN ('onerror', 'ontaskfailed') AND message IS NOT NULL)
SELECT signature, count(*) AS messages, count(DISTINCT operation_id) AS operations,
       min(message_time) AS first_seen, max(message_time) AS last_seen
FROM e GROUP BY signature ORDER BY messages DESC, signature LIMIT 20
"""

ERROR_MESSAGES_BY_PACKAGE_WEEK_SQL = f"""
WITH {_UNIQUE}, {_KEYED}, {_NAMES},
e AS (SELECT m.operation_id, CAST(m.message_time AS DATE) - CAST(dayofweek(m.message_time) AS INTEGER) AS week_start,
             k.fk, k.pk, k.nk, k.status
      FROM m JOIN k ON k.execution_id = m.operation_id
      WHERE lower(rtrim(m.event_name, ' ')) = 'onerror')
SELECT n.folder_name, n.project_name, n.package_name, e.week_start, count(*) AS errors,
       count(DISTINCT e.operation_id) AS runs_with_errors,
       count(DISTINCT CASE WHEN e.status = 4 THEN e.operation_id END) AS failed_runs_with_errors
FROM e JOIN names n USING (fk, pk, nk)
GROUP BY fk, pk, nk, n.folder_name, n.project_name, n.package_name, e.week_start
"""


PACKAGE_RUN_GAPS_SQL = f"""
WITH {_KEYED}, {_NAMES}, {_CLOCK},
g AS (SELECT fk, pk, nk,
             (epoch_us(start_time) - epoch_us(lag(start_time) OVER (PARTITION BY fk, pk, nk ORDER BY start_time))) / 3.6e9 AS gap_h
      FROM k WHERE start_time IS NOT NULL),
m AS (SELECT fk, pk, nk, count(gap_h) AS gaps, quantile_cont(gap_h, 0.5) AS median_gap_h FROM g GROUP BY ALL),
l AS (SELECT fk, pk, nk, count(*) AS runs, max(start_time) AS last_start FROM k WHERE start_time IS NOT NULL GROUP BY ALL)
SELECT n.folder_name, n.project_name, n.package_name, l.runs, l.last_start, m.median_gap_h,
       (epoch_us(clock.t) - epoch_us(l.last_start)) / 3.6e9 AS hours_since_last,
       coalesce(m.gaps >= 3 AND (epoch_us(clock.t) - epoch_us(l.last_start)) / 3.6e9 > 3 * m.median_gap_h, false) AS overdue
FROM l JOIN names n USING (fk, pk, nk) LEFT JOIN m USING (fk, pk, nk), clock
"""


ENVIRONMENT_FAILURE_RATES_SQL = """
SELECT server_name, lower(trim(environment_name)) AS environment, count(*) AS runs,
       count(*) FILTER (WHERE status = 4) AS failed, count(*) FILTER (WHERE status = 7) AS succeeded,
       CASE WHEN count(*) FILTER (WHERE status IN (4, 7)) > 0
            THEN (count(*) FILTER (WHERE status = 4))::DOUBLE / count(*) FILTER (WHERE status IN (4, 7)) END AS failure_rate
FROM executions GROUP BY 1, 2
"""

MESSAGES_OUTSIDE_RUN_SQL = f"""
WITH {_UNIQUE}
SELECT e.execution_id, e.package_name,
       count(*) FILTER (WHERE m.message_time < e.start_time) AS before_start,
       count(*) FILTER (WHERE e.end_time IS NOT NULL AND m.message_time > e.end_time) AS after_end,
       min(m.message_time) AS first_message_time, max(m.message_time) AS last_message_time
FROM m JOIN executions e ON e.execution_id = m.operation_id
WHERE e.start_time IS NOT NULL
GROUP BY e.execution_id, e.package_name
HAVING count(*) FILTER (WHERE m.message_time < e.start_time) > 0
    OR count(*) FILTER (WHERE e.end_time IS NOT NULL AND m.message_time > e.end_time) > 0
"""

STEP_PROFILE_SQL = f"""
WITH {_UNIQUE}, {_KEYED}, {_NAMES},
e AS (SELECT operation_id, message_source_name AS step, message_time AS t, lower(rtrim(event_name, ' ')) = 'onpreexecute' AS starts,
             lead(message_time) OVER w AS next_t, lead(lower(rtrim(event_name, ' '))) OVER w = 'onpostexecute' AS ended
      FROM m WHERE lower(rtrim(event_name, ' ')) IN ('onpreexecute', 'onpostexecute')
      WINDOW w AS (PARTITION BY operation_id, message_source_name ORDER BY message_time, event_message_id)),
p AS (SELECT k.fk, k.pk, k.nk, e.step, CASE WHEN e.ended THEN epoch_us(e.next_t) - epoch_us(e.t) END AS us
      FROM e JOIN k ON k.execution_id = e.operation_id WHERE e.starts),
g AS (SELECT fk, pk, nk, step, count(*) AS passes, count(us) AS finished, sum(us) AS total, max(us) AS longest FROM p GROUP BY ALL)
SELECT n.folder_name, n.project_name, n.package_name, step, passes, passes - finished AS unfinished, total / 1e6 AS total_s,
       total / finished / 1e6 AS mean_s, longest / 1e6 AS max_s, total / nullif(sum(total) OVER (PARTITION BY fk, pk, nk), 0) AS share
FROM g JOIN names n USING (fk, pk, nk)
"""

FAILURE_TRIAGE_SQL = f"""
WITH {_UNIQUE}, {_KEYED},
r AS (SELECT operation_id, message_source_name AS failed_step, message_time AS failed_at, message, {SIGNATURE_SQL} AS signature
      FROM m WHERE lower(rtrim(event_name, ' ')) IN ('onerror', 'ontaskfailed') AND message IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY operation_id ORDER BY message_time, event_message_id) = 1),
f AS (SELECT k.execution_id, k.package_name, fk, pk, nk, r.* EXCLUDE (operation_id)
      FROM k LEFT JOIN r ON r.operation_id = k.execution_id WHERE k.status = 4)
SELECT execution_id, package_name, failed_step, failed_at, message, signature,
       (SELECT count(*) FROM f x WHERE x.signature = f.signature AND (x.fk, x.pk, x.nk) = (f.fk, f.pk, f.nk) AND x.execution_id < f.execution_id) AS earlier_failures,
       (SELECT max(execution_id) FROM f x WHERE x.signature = f.signature AND (x.fk, x.pk, x.nk) = (f.fk, f.pk, f.nk) AND x.execution_id < f.execution_id) AS previous_exec_id,
       (SELECT count(DISTINCT (fk, pk, nk)) FROM f x WHERE x.signature = f.signature) AS packages
FROM f
"""


def _runs(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "executions")


def _messages(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "event_messages")


def package_run_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Run counts by outcome, success rate, first start and last end of every package."""
    return ra.package_run_summary(_runs(spark, tables))


def package_duration_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Succeeded-run duration statistics of every package."""
    return ra.package_duration_stats(_runs(spark, tables))


def daily_status_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Runs per start day and status code."""
    return ra.daily_status_counts(_runs(spark, tables))


def failure_streaks(spark: SparkSession, tables: str) -> DataFrame:
    """Packages whose latest runs failed in a row."""
    return ra.failure_streaks(_runs(spark, tables))


def recovery_times(spark: SparkSession, tables: str) -> DataFrame:
    """Failure spells and the run that recovered each."""
    return ra.recovery_times(_runs(spark, tables))


def stuck_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Runs running or stopping for 12 hours or more at the end of the log."""
    runs = _runs(spark, tables)
    return ra.stuck_runs(runs, log_clock(runs))


def long_running_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Runs over three times their package's median succeeded duration."""
    return ra.long_running_runs(_runs(spark, tables))


def peak_concurrent_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Most runs open at once on each server, and when."""
    runs = _runs(spark, tables)
    return ra.peak_concurrent_runs(runs, log_clock(runs))


def messages_per_run(spark: SparkSession, tables: str) -> DataFrame:
    """Messages, errors and warnings of every run."""
    return msg.messages_per_run(_runs(spark, tables), _messages(spark, tables))


def orphan_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Operations that logged messages but have no run."""
    return msg.orphan_messages(_runs(spark, tables), _messages(spark, tables))


def top_error_messages(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 most frequent error message signatures."""
    return msg.top_error_messages(_messages(spark, tables))


def error_messages_by_package_week(spark: SparkSession, tables: str) -> DataFrame:
    """Weekly error counts per package."""
    return msg.error_messages_by_package_week(_runs(spark, tables), _messages(spark, tables))


def package_run_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Usual interval between run starts of every package, and which are overdue at the end of the log."""
    runs = _runs(spark, tables)
    return ra.package_run_gaps(runs, log_clock(runs))


def environment_failure_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Failure rate per server and normalized environment name."""
    return ra.environment_failure_rates(_runs(spark, tables))


def messages_outside_run(spark: SparkSession, tables: str) -> DataFrame:
    """Runs with messages logged before their start or after their end."""
    return msg.messages_outside_run(_runs(spark, tables), _messages(spark, tables))


def step_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Where the time of every package goes, step by step."""
    return diagnosis.step_profile(_runs(spark, tables), _messages(spark, tables))


def failure_triage(spark: SparkSession, tables: str) -> DataFrame:
    """The error behind every failed run, and whether it is new, recurring or shared."""
    return diagnosis.failure_triage(_runs(spark, tables), _messages(spark, tables))


def package_change_points(spark: SparkSession, tables: str) -> DataFrame:
    """The runs from which packages began to take longer or shorter, or to fail more or less often."""
    return change_points.package_change_points(_runs(spark, tables))
