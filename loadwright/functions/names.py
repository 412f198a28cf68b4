"""Name comparison the way a case-insensitive database collation does it.

Object, package and database names compare ignoring letter case and trailing
spaces, and name filters use LIKE patterns with ``%``, ``_`` and ``[...]``
classes but no escape character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """The column with exactly this name, whatever characters it holds; a dot doesn't reach into a struct."""
    return F.col(f"`{name.replace('`', '``')}`")


def name_key(col: Column | str) -> Column:
    """Normalized name for grouping and matching: lower case, trailing spaces removed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.rtrim(c))


def _escape(ch: str) -> str:
    return ch if ch.isalnum() else "\\" + ch


def like_regex(pattern: str) -> str:
    """Translate a LIKE pattern into an anchored Java regular expression.

    ``%`` is any run of characters, ``_`` exactly one, ``[abc]``/``[a-z]`` a class
    and ``[^a]`` a negated class. Every other character is literal; there is no
    escape character, so a backslash matches itself. An unclosed ``[`` is literal.
    """
    out = ["(?s)^"]
    i, n = 0, len(pattern)
    while i < n:
        ch = pattern[i]
        if ch == "%":
            out.append(".*")
        elif ch == "_":
            out.append(".")
        elif ch == "[" and "]" in pattern[i + 1 :]:
            end = pattern.index("]", i + 1)
            body = pattern[i + 1 : end]
            negate = body.startswith("^")
            if negate:
                body = body[1:]
            parts = []
            j = 0
            while j < len(body):
                if j + 2 < len(body) and body[j + 1] == "-":
                    if body[j] <= body[j + 2]:  # a reversed range holds no character
                        parts.append(f"{_escape(body[j])}-{_escape(body[j + 2])}")
                    j += 3
                else:
                    parts.append(_escape(body[j]))
                    j += 1
            if not parts:
                # An empty class matches nothing, and "[^]" matches any character.
                out.append("." if negate else "(?!)")
            else:
                out.append("[" + ("^" if negate else "") + "".join(parts) + "]")
            i = end
        else:
            out.append(_escape(ch))
        i += 1
    out.append("\\z")
    return "".join(out)


def like(col: Column | str, pattern: str) -> Column:
    """True where ``col`` matches the LIKE ``pattern`` ignoring case and trailing spaces.

    A NULL value never matches (the predicate is NULL, which filters drop).
    """
    c = F.col(col) if isinstance(col, str) else col
    if pattern == "%":
        return c.isNotNull()
    return name_key(c).rlike(like_regex(pattern.rstrip(" ").lower()))
