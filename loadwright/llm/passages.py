"""Repeated passages: every byte covered by a 200-byte string that also starts elsewhere.

A suffix array of the whole corpus would sort one suffix per byte. Here only
suffixes that can still have an equal stretch are sorted. Texts fall into runs
of windows with a common anchor (see :mod:`loadwright.llm.anchors`). Runs whose
anchor occurs once hold nothing repeated, and runs with all bytes equal are
repeated whole. For the few others, mostly at the edges of repeated passages,
the suffixes that start in them are put in order by deep-shallow sorting: a
multikey sort splits them by a few leading characters, eight bytes wide, and
blind tries order what still agrees.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.llm.anchors import LENGTH, PLACES, context_hashes, window_runs
from loadwright.llm.tables import broadcast_if_short
from loadwright.session import cut_lineage

#: Characters of eight bytes after which sorting goes from shallow to deep.
SHALLOW = 4
#: Anchors with more different surroundings are split into parts by what their windows have in common.
HOT_CONTEXTS = 2000
HOT_PARTS = 8
BATCH_CONTEXTS = 4000
BROADCAST_DOCS = 300_000


class BlindTrie:
    """Strings of equal length in order of their first difference; only one stored string is read for each new one."""

    def __init__(self, first: bytes, owner: int):
        self.root: list = [len(first), first, [owner]]

    def add(self, text: bytes, owner: int) -> None:
        node = self.root
        while len(node) == 2:  # an inner node: [depth, {byte: node}]
            node = node[1].get(text[node[0]]) or next(iter(node[1].values()))
        if text == node[1]:
            node[2].append(owner)
            return
        differ = int.from_bytes(text) ^ int.from_bytes(node[1])
        depth = len(text) - (differ.bit_length() + 7) // 8
        other, above, node = node[1], None, self.root
        while len(node) == 2 and node[0] < depth:
            above, node = node, node[1][text[node[0]]]
        leaf = [len(text), text, [owner]]
        if len(node) == 2 and node[0] == depth:
            node[1][text[depth]] = leaf
            return
        inner = [depth, {other[depth]: node, text[depth]: leaf}]
        if above is None:
            self.root = inner
        else:
            above[1][text[above[0]]] = inner

    def leaves(self) -> Iterator[list[int]]:
        """Owners of equal strings, in the order of the strings."""
        nodes = [self.root]
        while nodes:
            node = nodes.pop()
            if len(node) == 2:
                nodes += [node[1][b] for b in sorted(node[1], reverse=True)]
            else:
                yield node[2]


def repeated_suffixes(data: bytes, starts: np.ndarray, group: np.ndarray) -> np.ndarray:
    """For each suffix start: whether another one of its group has the same first :data:`LENGTH` bytes."""
    repeated = np.zeros(len(starts), bool)
    words = np.ndarray((len(data) - 7,), "<u8", buffer=data, strides=(1,))
    rows = np.arange(len(starts))
    for depth in range(SHALLOW + 1):
        order = np.lexsort((words[starts[rows] + 8 * (depth - 1)], group)) if depth else np.argsort(group, kind="stable")
        rows, group = rows[order], group[order]
        new = np.ones(len(rows), bool)
        new[1:] = group[1:] != group[:-1]
        if depth:
            letters = words[starts[rows] + 8 * (depth - 1)]
            new[1:] |= letters[1:] != letters[:-1]
        group = np.cumsum(new)
        shared = np.bincount(group)[group] > 1
        rows, group = rows[shared], group[shared]
        if not len(rows):
            return repeated
    cuts = np.flatnonzero(np.append(True, group[1:] != group[:-1])).tolist()
    places, owners = (starts[rows] + 8 * SHALLOW).tolist(), rows.tolist()
    rest, found = LENGTH - 8 * SHALLOW, []
    for a, b in zip(cuts, [*cuts[1:], len(rows)]):
        trie = BlindTrie(data[places[a]:places[a] + rest], owners[a])
        for i in range(a + 1, b):
            trie.add(data[places[i]:places[i] + rest], owners[i])
        found += [owner for leaf in trie.leaves() if len(leaf) > 1 for owner in leaf]
    repeated[found] = True
    return repeated


def _runs(texts: pa.Array) -> pa.Array:
    """Runs of each text, copies of a run within it folded into one row, which then counts twice."""
    rows = []
    for text in texts:
        data = (text.as_py() or "").encode("utf-8", "surrogatepass")
        starts, lengths, places, keys = window_runs(data)
        contexts = context_hashes(data, starts, lengths)
        _, first, which, count = np.unique(contexts, return_index=True, return_inverse=True, return_counts=True)
        inner = np.flatnonzero(count[which] > 1)
        spans = _merge(starts[inner], starts[inner] + lengths[inner] + LENGTH - 1)
        rows.append({
            "start": starts[first], "shape": lengths[first] * 256 + places[first], "key": keys[first], "context": contexts[first],
            "times": np.minimum(count, 2), "own": [{"start": a, "end": b} for a, b in spans],
        })
    kinds = {"start": pa.int32(), "shape": pa.int32(), "key": pa.int64(), "context": pa.int64(), "times": pa.int32()}
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    return pa.array(rows, pa.struct([*((n, pa.list_(k)) for n, k in kinds.items()), ("own", pa.list_(span))]))


RUNS = "struct<start:array<int>,shape:array<int>,key:array<long>,context:array<long>,times:array<int>,own:array<struct<start:long,end:long>>>"


def _merge(starts, ends) -> list[tuple[int, int]]:
    """Union of half-open spans, sorted."""
    merged: list[list[int]] = []
    for a, b in sorted(zip(map(int, starts), map(int, ends))):
        if merged and a <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], b)
        else:
            merged.append([a, b])
    return [(a, b) for a, b in merged]


def _contexts(texts: pa.Array, wanted: pa.Array) -> pa.Array:
    """The bytes around each wanted run; for hot anchors in parts that are keyed by the bytes their windows share."""
    found = []
    for text, runs in zip(texts, wanted):
        data, own = (text.as_py() or "").encode("utf-8", "surrogatepass"), []
        for run in runs.as_py():
            start, (length, place) = run["start"], divmod(run["shape"], 256)
            anchor, parts = start + place, HOT_PARTS if run["hot"] else 1
            width = -(-PLACES // parts)
            for part in range(parts):  # windows that start between ``low`` and ``high`` bytes before the anchor
                low, high = part * width, min((part + 1) * width, PLACES) - 1
                first, last = max(start, anchor - high), min(start + length - 1, anchor - low)
                if first <= last:
                    key = run["key"]
                    if parts > 1:
                        key = xxhash.xxh3_64_intdigest(data[anchor - low:anchor - high + LENGTH], key & (2**64 - 1)) - (1 << 63)
                    own.append({"key": key, "start": first, "place": anchor - first, "bytes": data[first:last + LENGTH], "times": run["times"]})
        found.append(own)
    kind = pa.struct([("key", pa.int64()), ("start", pa.int64()), ("place", pa.int32()), ("bytes", pa.binary()), ("times", pa.int32())])
    return pa.array(found, pa.list_(kind))


CONTEXTS = "array<struct<key:long,start:long,place:int,bytes:binary,times:int>>"


def _sort_groups(rows: pd.DataFrame) -> pd.DataFrame:
    """Spans ``(row, start, end)`` of repeated bytes in the contexts of some whole groups."""
    sizes = rows["bytes"].str.len().to_numpy()
    counts, bases = sizes - LENGTH + 1, np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(rows)), counts)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    _, group = np.unique(rows["key"].to_numpy(), return_inverse=True)
    before = rows["place"].to_numpy()[owner] - inside  # equal windows start equally far before their anchor
    repeated = repeated_suffixes(b"".join(rows["bytes"]), bases[owner] + inside, group[owner] * 256 + before)
    repeated &= (rows["times"].to_numpy() == 1)[owner]
    owner, inside = owner[repeated], inside[repeated]
    breaks = np.flatnonzero((owner[1:] != owner[:-1]) | (inside[1:] > inside[:-1] + 1))
    first, last = (np.append(0, breaks + 1), np.append(breaks, len(owner) - 1)) if len(owner) else (breaks, breaks)
    start = rows["start"].to_numpy()[owner[first]]
    return pd.DataFrame({"row": rows["row"].to_numpy()[owner[first]], "start": start + inside[first], "end": start + inside[last] + LENGTH})


def _sorted_spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held, count = [], 0
    for batch in batches:
        for at in range(0, len(batch), BATCH_CONTEXTS):
            held.append(batch.iloc[at:at + BATCH_CONTEXTS])
            count += len(held[-1])
            if count >= BATCH_CONTEXTS:
                rows = pd.concat(held, ignore_index=True)
                whole = int(np.searchsorted(rows["key"].to_numpy(), rows["key"].iloc[-1]))
                if whole:
                    yield _sort_groups(rows.iloc[:whole])
                held, count = [rows.iloc[whole:]], len(rows) - whole
    if count:
        yield _sort_groups(pd.concat(held, ignore_index=True))


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for text, own in zip(texts, spans):
        data = (text.as_py() or "").encode("utf-8", "surrogatepass")
        own = own.as_py() or []
        merged = _merge([s["start"] for s in own], [s["end"] for s in own])
        kept = [data[a:b] for a, b in zip([0, *(b for _, b in merged)], [*(a for a, _ in merged), len(data)])]
        rows.append({"removed": [{"start": a, "end": b} for a, b in merged], "kept": b"".join(kept)})
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    return pa.array(rows, pa.struct([("removed", pa.list_(span)), ("kept", pa.binary())]))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_bytes, removed, kept)``: removed byte spans of each text's UTF-8 bytes, and the bytes left.

    All occurrences of a repeated passage go, the first included, and repeats
    within one text count. Spans are judged on the input. NULL texts count as
    empty; texts under 200 bytes are never touched. Ids must be unique, except
    that repeated rows count as copies of each other. A row without an id is
    kept whole, though its text counts as a copy for others.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("row"), F.col(text_col).alias("text"))
    found = cut_lineage(texts.select("row", F.arrow_udf(_runs, RUNS)("text").alias("r")).where(F.size("r.start") > 0))
    zipped = F.arrays_zip("r.start", "r.shape", "r.key", "r.context", "r.times")
    runs = found.select("row", F.explode(zipped).alias("r")).select("row", "r.*")
    common = runs.groupBy("key").agg(F.sum("times").alias("n"), (F.min("context") != F.max("context")).alias("mixed")).where(F.col("n") > 1).drop("n")
    common = cut_lineage(runs.join(common, "key"))
    classes = common.groupBy("key", "context", "mixed").agg(F.sum("times").alias("n"), F.min(F.struct("row", "start", "shape")).alias("at"))
    whole = common.join(classes.where(F.col("n") > 1).select("key", "context"), ["key", "context"])
    whole = whole.select("row", F.col("start").cast("long").alias("start"), (F.col("start").cast("long") + F.floor(F.col("shape") / 256) + LENGTH - 1).alias("end"))
    open_ = classes.where("mixed")
    hot = open_.groupBy("key").agg((F.count(F.lit(1)) > HOT_CONTEXTS).alias("hot"))
    picked = open_.join(hot, "key").select("at.*", "key", "hot", F.least("n", F.lit(2)).cast("int").alias("times"))
    wanted = picked.groupBy("row").agg(F.collect_list(F.struct("start", "shape", "key", "hot", "times")).alias("wanted"))
    wanted = broadcast_if_short(wanted, BROADCAST_DOCS)
    around = texts.join(wanted, "row").select("row", F.explode(F.arrow_udf(_contexts, CONTEXTS)("text", "wanted")).alias("c")).select("row", "c.*")
    edges = around.repartition("key").sortWithinPartitions("key").mapInPandas(_sorted_spans, f"row {kind}, start long, end long")
    own = found.select("row", F.explode("r.own").alias("s")).select("row", "s.*")
    spans = whole.unionByName(edges).unionByName(own).groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    judged = texts.join(spans, "row", "left").select("row", "text", F.arrow_udf(_cut, "struct<removed:array<struct<start:long,end:long>>,kept:binary>")("text", "spans").alias("c"))
    return judged.select(F.col("row").alias(id_col), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "c.removed", "c.kept")
