"""Run status codes of the package run log."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status codes of a package run and their names.
STATUS_LABELS = {
    1: "Created",
    2: "Running",
    3: "Cancelled",
    4: "Failed",
    5: "Pending",
    6: "Ended Unexpectedly",
    7: "Succeeded",
    8: "Stopping",
    9: "Completed",
}

SUCCEEDED = 7
FAILED = 4


def status_label(col: Column | str) -> Column:
    """Name of a status code; NULL for an unknown code or NULL."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for code, label in STATUS_LABELS.items():
        expr = F.when(c == code, F.lit(label)) if expr is None else expr.when(c == code, F.lit(label))
    return expr
