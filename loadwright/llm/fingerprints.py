"""Document fingerprints: a Merkle tree over a text's sections and paragraphs.

A section ends with a blank line or before a ``#`` heading, a paragraph with
its line. Long paragraphs are cut further into pieces of about 32 bytes at
places that only the nearby bytes decide, so an edit changes the pieces it
touches and no others. Equal roots mean equal texts; where roots differ, only
differing branches need to be followed to find the edit.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW = 8
MIX = np.uint64(0x9E3779B97F4A7C15)


def _digest(data: bytes, size: int = 8) -> bytes:
    return blake2b(data, digest_size=size).digest()


@dataclass(frozen=True)
class Tree:
    """``ends[i]`` is where piece ``i`` ends in the UTF-8 bytes; paragraphs and sections hold (digest, last piece + 1)."""

    root: str
    leaves: list[bytes]
    ends: list[int]
    paragraphs: list[tuple[bytes, int]]
    sections: list[tuple[bytes, int]]


def _piece_ends(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """End offsets of the pieces, and those of them that end a paragraph."""
    n = len(data)
    lines = np.flatnonzero(np.frombuffer(data, np.uint8) == 10) + 1
    paragraphs = lines if len(lines) and lines[-1] == n else np.append(lines, n)
    if n <= WINDOW:
        return paragraphs, paragraphs
    near = np.ndarray((n - WINDOW + 1,), "<u8", buffer=data, strides=(1,))
    cuts = np.flatnonzero((near * MIX) >> np.uint64(59) == 0) + WINDOW
    starts = np.append(0, lines)
    cuts = cuts[cuts - starts[np.searchsorted(starts, cuts, "right") - 1] >= WINDOW]
    return np.union1d(cuts, paragraphs), paragraphs


def merkle_tree(text: str | None) -> Tree:
    """The tree of a text; NULL counts as empty."""
    data = (text or "").encode("utf-8", "surrogatepass")
    if not data:
        return Tree(_digest(b"", 16).hex(), [], [], [], [])
    ends, paragraph_ends = _piece_ends(data)
    stops = np.searchsorted(ends, paragraph_ends) + 1
    ends = ends.tolist()
    leaves = [_digest(data[a:b]) for a, b in zip([0, *ends], ends)]
    paragraphs, sections, first, begun = [], [], 0, 0
    for start, end, stop in zip([0, *paragraph_ends.tolist()], paragraph_ends.tolist(), stops.tolist()):
        if data[start:start + 1] == b"#" and len(paragraphs) > begun:
            sections.append((_digest(b"".join(d for d, _ in paragraphs[begun:])), first))
            begun = len(paragraphs)
        paragraphs.append((_digest(b"".join(leaves[first:stop])), stop))
        first = stop
        if not data[start:end].strip():
            sections.append((_digest(b"".join(d for d, _ in paragraphs[begun:])), stop))
            begun = len(paragraphs)
    if begun < len(paragraphs):
        sections.append((_digest(b"".join(d for d, _ in paragraphs[begun:])), first))
    return Tree(_digest(b"".join(d for d, _ in sections), 16).hex(), leaves, ends, paragraphs, sections)


def _weights(tree: Tree) -> Counter:
    found: Counter = Counter()
    for leaf, start, end in zip(tree.leaves, [0, *tree.ends], tree.ends):
        found[leaf] += end - start
    return found


def likeness(one: Tree, other: Tree) -> float:
    """Share of both texts' bytes that lie in pieces the other text has too: 1 for equal texts, 0 for unrelated ones."""
    if one.root == other.root:
        return 1.0
    if not one.leaves or not other.leaves:
        return 0.0
    a, b = _weights(one), _weights(other)
    return 2 * sum(min(n, b[leaf]) for leaf, n in a.items() if leaf in b) / (one.ends[-1] + other.ends[-1])


def edited_spans(old: Tree, new: Tree) -> list[tuple[int, int]]:
    """Byte spans of ``new`` in branches ``old`` doesn't have, following differing branches only."""
    if old.root == new.root:
        return []
    sections, paragraphs, leaves = ({d for d, _ in old.sections}, {d for d, _ in old.paragraphs}, set(old.leaves))
    spans: list[tuple[int, int]] = []
    first = at = 0
    for digest, stop in new.sections:
        while at < len(new.paragraphs) and new.paragraphs[at][1] <= stop:
            inner, last = new.paragraphs[at]
            if digest not in sections and inner not in paragraphs:
                for i in range(first, last):
                    if new.leaves[i] not in leaves:
                        start = new.ends[i - 1] if i else 0
                        if spans and spans[-1][1] == start:
                            start = spans.pop()[0]
                        spans.append((start, new.ends[i]))
            first, at = last, at + 1
    return spans


COMPARED = "struct<root:string,other_root:string,likeness:double,next_likeness:double>"


def _compare(text: pa.Array, other: pa.Array, following: pa.Array) -> pa.Array:
    rows = []
    for a, b, c in zip(text, other, following):
        tree, changed = merkle_tree(a.as_py()), merkle_tree(b.as_py())
        rows.append((tree.root, changed.root, likeness(tree, changed), likeness(tree, merkle_tree(c.as_py()))))
    names = ["root", "other_root", "likeness", "next_likeness"]
    kinds = [pa.string(), pa.string(), pa.float64(), pa.float64()]
    return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)


def _root(text: pa.Array) -> pa.Array:
    return pa.array([merkle_tree(t.as_py()).root for t in text], pa.string())


def fingerprint(text: Column | str) -> Column:
    """The root of each text's tree as 32 hex digits."""
    return F.arrow_udf(_root, "string")(text)


def with_next_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, text, next_text)``: each document beside the next one by id, the last beside the first.

    Texts move in one shuffle. The ids are cut into runs at exact values taken
    from their distribution (as many runs as four times the shuffle
    partitions, the only values the driver sees), and the first document of
    each run also goes to the run before it. NULL ids come first; repeated ids
    follow one another in text order.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    runs = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = docs.agg(F.percentile_approx("id", [i / runs for i in range(runs)], 100 * runs), F.min("id"), F.count_if(F.col("id").isNull())).first()
    if bounds[1] is None:
        starts = [None]
    else:
        starts = [None] * bool(bounds[2]) + sorted({bounds[1], *bounds[0]})
    known = [s for s in starts if s is not None]
    step = max(1, int(len(known) ** 0.5))
    rows = [known[i:i + step] for i in range(0, len(known), step)]
    if known:
        kind = docs.schema["id"].dataType
        grid = F.array(*[F.array(*[F.lit(x).cast(kind) for x in row]) for row in rows])
        line = F.greatest(F.size(F.filter(grid, lambda row: row[0] <= F.col("id"))), F.lit(1))
        run = (line - 1) * step + F.size(F.filter(F.element_at(grid, line), lambda x: x <= F.col("id"))) - 1 + len(starts) - len(known)
        head = F.col("id") == F.element_at(F.element_at(grid, line), F.pmod(F.col("_run") - (len(starts) - len(known)), F.lit(step)) + 1)
        placed = docs.withColumn("_run", F.when(F.col("id").isNull(), 0).otherwise(run)).withColumn("_head", F.col("id").isNull() | head)
    else:
        placed = docs.withColumn("_run", F.lit(0)).withColumn("_head", F.lit(True))
    before = F.pmod(F.col("_run") - 1, F.lit(len(starts)))
    copies = F.when(F.col("_head"), F.array(F.struct(F.col("_run").alias("run"), F.lit(False).alias("guest")), F.struct(before.alias("run"), F.lit(True).alias("guest"))))
    spread = placed.select("id", "text", F.explode(F.coalesce(copies, F.array(F.struct(F.col("_run").alias("run"), F.lit(False).alias("guest"))))).alias("at"))
    order = Window.partitionBy("at.run").orderBy("at.guest", "id", "text")
    paired = spread.withColumn("next_text", F.lead("text").over(order)).where(~F.col("at.guest"))
    return paired.select(F.col("id").alias(id_col), F.col("text").alias(text_col), "next_text")


def compare_texts(pairs: DataFrame, text: str, other: str, following: str) -> DataFrame:
    """Add ``tree``: the roots of ``text`` and ``other`` and the likeness of ``text`` to both other columns."""
    return pairs.withColumn("tree", F.arrow_udf(_compare, COMPARED)(text, other, following))
