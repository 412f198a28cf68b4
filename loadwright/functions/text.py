"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a value: tab, line feed, carriage return, space.
TRIMMED_CHARACTERS = "\t\n\r "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_whitespace(col: Column | str) -> Column:
    """Remove tab, LF, CR and space from both ends; NULL stays NULL.

    Only those four characters are removed, so a no-break space or other Unicode
    space stays, and an all-whitespace value becomes the empty string.
    """
    return F.btrim(_col(col), F.lit(TRIMMED_CHARACTERS))


def drop_final_comma(col: Column | str) -> Column:
    """Remove exactly one trailing comma, if present, without trimming again."""
    c = _col(col)
    return F.when(c.endswith(","), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def message_signature(col: Column | str) -> Column:
    """Group key for log messages that differ only in numbers.

    The text is trimmed, cut before its first CR or LF, every run of ASCII
    digits becomes ``#`` and the result is lower-cased.
    """
    first_line = F.regexp_extract(trim_whitespace(col), r"^[^\r\n]*", 0)
    return F.lower(F.regexp_replace(first_line, r"[0-9]+", "#"))
