"""Near-duplicate documents by SimHash, compared bit plane by bit plane.

Fingerprints within ``radius`` bits of each other agree on at least two of
``radius + 2`` bit blocks, so only fingerprints sharing such a pair of blocks
meet. Within a bucket, bit ``k`` of 64 fingerprints lies in one machine word
(bit ``k``'s plane). One XOR and a few AND/XOR steps on bitwise counters then
advance 64 distances at once, and words in which every distance has passed the
radius are abandoned.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.llm.graph import connected_components
from loadwright.llm.tables import broadcast_if_short
from loadwright.session import cut_lineage

BUCKET_ROWS = 8192
BATCH_ROWS = 65_536
SEED = 42


def simhash(text: str | None, shingle_words: int = 4) -> int:
    """64-bit SimHash of a text's word shingles: a bit is set if it is set in over half of their XXH64 hashes.

    A-Z are lower-cased and words are split at ASCII white space. A text with
    fewer words than a shingle is one shingle; without words, or NULL, it is 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), [e + i for i, e in enumerate(accumulate(map(len, words)))]
    stops = ends[shingle_words - 1:] or ends[-1:]
    starts, ones = [0, *(e + 1 for e in ends)], np.zeros(64, np.int64)
    for i in range(0, len(stops), BATCH_ROWS):
        hashes = b"".join([xxhash.xxh64_digest(joined[a:b], SEED) for a, b in zip(starts[i:i + BATCH_ROWS], stops[i:i + BATCH_ROWS])])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(stops)).tobytes(), "big")


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """The SimHash of each text as a signed 64-bit number."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(t.as_py(), shingle_words) for t in texts], np.uint64).view(np.int64))

    return of(text)


def _over(counters: list[np.ndarray], spilled: np.ndarray, radius: int) -> np.ndarray:
    """A word with a 1 for each distance above the radius."""
    above, level = spilled.copy(), ~np.zeros_like(spilled)
    for k in reversed(range(len(counters))):
        if radius >> k & 1:
            level &= counters[k]
        else:
            above |= level & counters[k]
            level &= ~counters[k]
    return above


def near_pairs(planes: np.ndarray, valid: np.ndarray, lag: int, radius: int) -> np.ndarray:
    """Positions ``i`` marked in ``valid`` whose fingerprint is within ``radius`` bits of that at ``i + lag``."""
    words = np.flatnonzero(valid)
    alive, (skip, shift) = valid[words], divmod(lag, 64)
    counters = [np.zeros(len(words), np.uint64) for _ in range(radius.bit_length())]
    spilled = np.zeros(len(words), np.uint64)
    for first in range(0, 64, 16):
        for plane in planes[first:first + 16]:
            there = plane[words + skip] >> np.uint64(shift)
            if shift:
                there |= plane[words + skip + 1] << np.uint64(64 - shift)
            carry = plane[words] ^ there
            for k, counter in enumerate(counters):
                counters[k], carry = counter ^ carry, counter & carry
            spilled |= carry
        alive &= ~_over(counters, spilled, radius)
        left = alive != 0
        if not left.all():
            words, alive, spilled, counters = words[left], alive[left], spilled[left], [c[left] for c in counters]
        if not len(words):
            break
    bits = np.unpackbits(alive.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    at, bit = np.nonzero(bits)
    return words[at] * 64 + bit


def _pack(bits: np.ndarray, words: int) -> np.ndarray:
    """Rows of 0/1 as little-endian 64-bit words, padded with zeros to ``words``."""
    packed = np.packbits(bits, axis=-1, bitorder="little")
    out = np.zeros((*bits.shape[:-1], words * 8), np.uint8)
    out[..., :packed.shape[-1]] = packed
    return out.view(np.uint64)


def bucket_components(bucket: np.ndarray, prints: np.ndarray, radius: int) -> np.ndarray:
    """For rows sorted by bucket: the position of one fixed member of each row's linked group within its bucket.

    Rows already known to be linked aren't compared again, so a bucket full of
    near copies settles after a few steps instead of yielding all its pairs.
    """
    n = len(prints)
    label = np.arange(n)
    if n < 2:
        return label
    size = -(-n // 64)
    bits = np.unpackbits(prints.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    planes = _pack(np.ascontiguousarray(bits.T), 2 * size + 2)
    last = np.searchsorted(bucket, bucket, "right") - np.arange(n)
    for lag in range(1, int(last.max())):
        rows = n - lag
        open_ = (last[:rows] > lag) & (label[:rows] != label[lag:])
        if not open_.any():
            continue
        found = near_pairs(planes, _pack(open_, size), lag, radius)
        if not len(found):
            continue
        to: dict[int, int] = {}
        for a, b in set(zip(label[found].tolist(), label[found + lag].tolist())):
            while a in to:
                a = to[a]
            while b in to:
                b = to[b]
            if a != b:
                to[max(a, b)] = min(a, b)
        new = np.arange(n)
        for a in sorted(to):
            new[a] = new[to[a]]
        label = new[label]
    return label


def _link(radius: int):
    """Streams rows sorted by bucket and yields links that connect each bucket's near fingerprints."""

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        label = bucket_components(rows["bucket"].to_numpy(), rows["print"].to_numpy(), radius)
        prints, moved = rows["print"].to_numpy(), label != np.arange(len(rows))
        return pd.DataFrame({"a": prints[moved], "b": prints[label[moved]]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, count = [], 0
        for batch in batches:
            held.append(batch)
            count += len(batch)
            if count >= BATCH_ROWS:
                rows = pd.concat(held, ignore_index=True)
                whole = int(np.searchsorted(rows["bucket"].to_numpy(), rows["bucket"].iloc[-1]))
                yield links(rows.iloc[:whole])
                held, count = [rows.iloc[whole:]], len(rows) - whole
        if held:
            yield links(pd.concat(held, ignore_index=True))

    return run


def block_keys(value: Column, radius: int) -> Column:
    """One key for each pair of the ``radius + 2`` bit blocks; values within the radius share at least one key."""
    edges = [round(i * 64 / (radius + 2)) for i in range(radius + 3)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]
    both = [x | y for x, y in combinations(masks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in both]
    return F.array(*[F.xxhash64(F.lit(i), value.bitwiseAND(F.lit(m).cast("long"))) for i, m in enumerate(signed)])


def split_buckets(rows: DataFrame, bucket: str, member: str, most: int) -> DataFrame:
    """Cut buckets of over ``most`` rows into parts and pair the parts up, so that any two members still meet.

    Each row of such a bucket is repeated once for each part. The table of
    large buckets is broadcast only if it is small.
    """
    large = broadcast_if_short(rows.groupBy(bucket).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > most))
    if large.isEmpty():
        return rows
    parts = F.ceil(F.col("_n") / (most / 2)).cast("int")
    part = F.pmod(F.xxhash64(F.lit(7), member), parts).cast("int")
    joined = rows.join(large, bucket, "left")
    meet = F.transform(F.sequence(F.lit(0), parts - 1), lambda j: F.xxhash64(bucket, F.least(j, part), F.greatest(j, part)))
    return joined.withColumn(bucket, F.explode(F.when(F.col("_n").isNull(), F.array(F.col(bucket))).otherwise(meet))).drop("_n")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", radius: int = 4, shingle_words: int = 4) -> DataFrame:
    """``(id, fingerprint, component_id)``: each document with the smallest id it is linked to, directly or through others.

    Documents link when their fingerprints differ in at most ``radius`` bits
    (up to 62). Equal fingerprints are reduced to their smallest id first.
    NULL and empty texts have fingerprint 0 and link like any other; rows
    with a repeated id each keep their own fingerprint.
    """
    prints = cut_lineage(docs.select(F.col(id_col).alias("id"), fingerprint(text_col, shingle_words).alias("print")))
    classes = _linked_prints(prints, radius)
    return prints.join(classes, "print").select(F.col("id").alias(id_col), F.col("print").alias("fingerprint"), "component_id")


def _linked_prints(prints: DataFrame, radius: int) -> DataFrame:
    """Each ``print`` with its ``component``, named by a fingerprint, and ``component_id``, the smallest id there."""
    nodes = prints.groupBy("print").agg(F.min("id").alias("first_id"))
    keyed = nodes.select("print", F.explode(block_keys(F.col("print"), radius)).alias("bucket"))
    rows = split_buckets(keyed, "bucket", "print", BUCKET_ROWS).select("bucket", "print")
    links = rows.repartition("bucket").sortWithinPartitions("bucket").mapInPandas(_link(radius), "a long, b long")
    members = nodes.join(connected_components(links).withColumnRenamed("node", "print"), "print", "left").withColumn("component", F.coalesce("component", "print"))
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return members.join(smallest, "component").select("print", "component", "component_id")


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", radius: int = 4, shingle_words: int = 4) -> DataFrame:
    """The rows of ``docs`` without near duplicates: one row of each linked group stays.

    It is the one with the smallest id; rows without an id come last. Rows are
    told apart by id and text, so of several texts under one id each is judged
    on its own, and of equal rows one stays.
    """
    prints = cut_lineage(docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), fingerprint(text_col, shingle_words).alias("print")))
    row = F.struct(F.col("id").isNull().alias("nameless"), "id", "text_hash")
    rows = prints.join(_linked_prints(prints, radius), "print").groupBy("component", row.alias("row")).agg(F.count(F.lit(1)).alias("copies"))
    best = rows.groupBy("component").agg(F.min("row").alias("best"))
    judged = cut_lineage(rows.join(best, "component").where((F.col("row") != F.col("best")) | (F.col("copies") > 1)).select("row.*", (F.col("row") == F.col("best")).alias("stays")))

    def matching(some: DataFrame, how: str) -> DataFrame:
        some = broadcast_if_short(some.select("id", "text_hash"))
        return docs.join(some, docs[id_col].eqNullSafe(some["id"]) & (F.xxhash64(docs[text_col]) == some["text_hash"]), how)

    repeated = judged.where("stays")
    kept = matching(judged, "left_anti")
    return kept if repeated.isEmpty() else kept.unionAll(matching(repeated, "left_semi").dropDuplicates([id_col, text_col]))
