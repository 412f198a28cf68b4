"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from Spark's built-in
functions, so it stays inside whole-stage code generation.
"""

from loadwright.functions.names import like, like_regex, name_key, named
from loadwright.functions.text import drop_final_comma, message_signature, trim_whitespace
from loadwright.functions.time import (
    floor_time,
    minute_boundaries,
    minute_index,
    seconds_between,
    truncate_fraction,
    ts_literal,
    week_start,
    week_start_date,
)
from loadwright.functions.status import STATUS_LABELS, status_label

__all__ = [
    "STATUS_LABELS",
    "drop_final_comma",
    "floor_time",
    "like",
    "like_regex",
    "message_signature",
    "minute_boundaries",
    "minute_index",
    "name_key",
    "named",
    "seconds_between",
    "status_label",
    "trim_whitespace",
    "truncate_fraction",
    "ts_literal",
    "week_start",
    "week_start_date",
]
