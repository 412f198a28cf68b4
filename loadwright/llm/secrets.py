"""Secrets in texts, told apart from copied examples by who holds them.

Every text is searched for three fixed kinds of credentials and for other
random-looking strings. Each value's hash is then counted over the whole
corpus by distinct repositories and owners: a value that many owners share is
a copied example, one that stays with a single owner looks live.
"""

from __future__ import annotations

import re
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.session import cut_lineage

#: Credential kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ASSIGN_WORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
RANDOM = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}(?![A-Za-z0-9+/_-])")
FOUND = "array<struct<start:int,kind:int,end:int,value:string>>"
SPANS = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("value", pa.string())]))


def _looks_random(value: str) -> bool:
    """Upper and lower case and digits, changing class often: not a path, an identifier or a word."""
    classes = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "-" for c in value]
    return {"d", "u", "l"} <= set(classes) and 3 * sum(a != b for a, b in zip(classes, classes[1:])) >= len(value)


def find_candidates(text: str | None) -> list[tuple[int, int, int, str]]:
    """``(start, kind, end, hash of the value)`` in code points, sorted; kinds are positions in :data:`KINDS`."""
    if not text:
        return []
    found = []
    lowered = text.encode("utf-8", "surrogatepass").lower()
    if any(word in lowered for word in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    covered = sorted(found)
    if any(len(word) >= 20 for word in lowered.split()):
        found += [(m.start(), 3, m.end(), m[0]) for m in RANDOM.finditer(text) if _looks_random(m[0]) and not any(a < m.end() and m.start() < b for a, _, b, _ in covered)]
    return [(a, k, b, sha256(v.encode("utf-8", "surrogatepass")).hexdigest()[:32]) for a, k, b, v in sorted(found)]


def _candidates(texts: pa.Array) -> pa.Array:
    names = ("start", "kind", "end", "value")
    return pa.array([[dict(zip(names, c)) for c in find_candidates(t.as_py())] for t in texts], SPANS)


def scan_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repository_col: str = "source", owner_col: str = "source", most_owners: int = 1
) -> DataFrame:
    """``(id, secrets)``: per document an array of ``(start, kind, end, value, repositories, owners, live)``, by start.

    ``value`` is a hash, never the secret. ``live`` marks values held by at
    most ``most_owners`` owners. Random-looking strings are listed only when
    live; the three fixed kinds always. NULL and empty texts have none, a NULL
    owner counts as one more owner, and rows with a repeated id are merged.
    """
    found = cut_lineage(docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(repository_col).cast("string"), F.lit("")).alias("repository"),
        F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"), F.arrow_udf(_candidates, FOUND)(text_col).alias("found"),
    ))
    spans = found.select("id", "repository", "owner", F.explode("found").alias("s")).select("id", "repository", "owner", "s.*")
    held = spans.select("value", "repository", "owner").distinct().groupBy("value").agg(F.count_distinct("repository").alias("repositories"), F.count_distinct("owner").alias("owners"))
    judged = spans.join(held, "value").withColumn("live", F.col("owners") <= most_owners).where((F.col("kind") < 3) | F.col("live"))
    fields = F.struct("start", "kind", "end", "value", "repositories", "owners", "live")
    listed = judged.groupBy("id").agg(F.array_sort(F.collect_set(fields)).alias("secrets"))
    empty = F.array().cast(listed.schema["secrets"].dataType)
    ids = found.select("id").distinct()
    return ids.join(listed, ids["id"].eqNullSafe(listed["id"]), "left").select(ids["id"].alias(id_col), F.coalesce("secrets", empty).alias("secrets"))
