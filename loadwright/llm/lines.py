"""Duplicate and nearly duplicate lines: one occurrence stays in the corpus.

Lines are compared by their words, so case, spacing and outer punctuation don't
matter. Every line gets a few bands, which nearly equal lines share and unrelated
lines seldom do. A long line's bands are min-hashes of the letters that follow
each space; a short line's are made of three min-hashes each of its joints, the
few bytes around each space. Lines that share a band meet in a bucket; those whose
prints, one bit from each of 64 min-hashes, are close there are fetched, and
those with enough edit similarity are linked. Of every connected group, only the
occurrence with the smallest document id and line number stays.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.llm.graph import connected_components
from loadwright.llm.simhash import BATCH_ROWS, bucket_components, split_buckets
from loadwright.llm.tables import broadcast_if_short, stored
from loadwright.llm.words import EDGES, words
from loadwright.session import cut_lineage

#: Bands of a long line, each the min-hash of the letters after its spaces, so many bytes at a time.
LONG_BANDS, WINDOW = 12, 14
#: Bands of a short line, and how many min-hashes of joints must agree in each.
BANDS, BAND_HASHES = 24, 3
#: Lines of at least and at most so many letters count as long and short; those in between as both, so that similar lines always share a kind.
LONG, SHORT = 60, 75
#: Of 64 bits, one from each min-hash; lines that differ in more aren't fetched. Unrelated lines differ in about 32.
MOST_BITS = 22
FACTORS = np.random.default_rng(5).integers(0, 1 << 31, BANDS * BAND_HASHES, np.uint32) * np.uint32(2) + np.uint32(1)
#: Letters hashed at a time, so that their joints stay in the processor's cache.
HASHED_LETTERS = 200_000
#: Words skipped at once, in either of two lines, to find where they go on alike; the fewest first.
SKIPPED_WORDS = 4
SKIPS = sorted([(x, y) for x in range(SKIPPED_WORDS + 1) for y in range(SKIPPED_WORDS + 1) if x + y], key=lambda s: (max(s), sum(s)))
BUCKET_ROWS = 4096
#: Bands that are sorted together in one task.
PART_BANDS = 1_000_000
#: In buckets of more lines it costs less to compare lines again than to look up for every pair where it is compared.
LOOKED_UP = 1000
BROADCAST_DOCS = 300_000
LEAST_WORDS = 2


def _mixed(numbers: np.ndarray) -> np.ndarray:
    """64-bit numbers as 32-bit hashes."""
    numbers = (numbers ^ numbers >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15)
    return ((numbers ^ numbers >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(32)).astype(np.uint32)


def _least(hashes: np.ndarray, starts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Min-hashes of each line, whose hashes begin at ``starts``: a column for each factor."""
    least = np.stack([np.minimum.reduceat(hashes * f, starts) for f in factors], axis=1)
    return (least ^ least >> np.uint32(15)) * np.uint32(0x85EBCA6B)


def _lines_at(chosen: np.ndarray, starts: np.ndarray, counts: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of some lines only, and where each of these lines begins."""
    return hashes[np.repeat(chosen, counts)], np.cumsum(counts[chosen]) - counts[chosen]


def _min_hashes(lines: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Print and number of bands of each line, given as words with single spaces between, and all bands in a row."""
    data = "".join([f"\n\n\n {line} \n\n\n\n" for line in lines]).encode("utf-8", "surrogatepass")
    letters, eights = np.frombuffer(data, np.uint8), np.ndarray((len(data) - 7,), "<u8", buffer=data, strides=(1,))
    spaces = np.flatnonzero(letters == 32)
    starts = np.flatnonzero(letters[spaces - 1] == 10)
    counts = np.diff(starts, append=len(spaces))
    joints = _mixed(eights[spaces - 3] << np.uint64(8))  # three bytes on either side
    prints = np.packbits((_least(joints, starts, FACTORS[:64]) >> np.uint32(31)).astype(np.uint8), axis=1).view(">i8").ravel().astype(np.int64)

    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    long, short = sizes >= LONG, sizes <= SHORT
    bands, used = np.zeros((len(lines), LONG_BANDS + BANDS), np.uint32), np.zeros((len(lines), LONG_BANDS + BANDS), bool)
    used[:, :LONG_BANDS], used[:, LONG_BANDS:] = long[:, None], short[:, None]
    if long.any():
        ends = np.repeat(spaces[starts + counts - 1], counts)
        at, first = _lines_at(long, starts, counts, np.minimum(spaces + 1, ends - WINDOW))  # the last ones end with the line
        bands[long, :LONG_BANDS] = _least(_mixed(eights[at] * np.uint64(0xC2B2AE3D27D4EB4F) ^ eights[at + WINDOW - 8]), first, FACTORS[:LONG_BANDS])
    if short.any():
        mixed = _least(*_lines_at(short, starts, counts, joints), FACTORS)
        for i in range(BAND_HASHES):
            bands[short, LONG_BANDS:] = (bands[short, LONG_BANDS:] ^ mixed[:, i::BAND_HASHES]) * np.uint32(0xC2B2AE35)
            bands[short, LONG_BANDS:] ^= bands[short, LONG_BANDS:] >> np.uint32(16)
    bands = (bands ^ FACTORS[:LONG_BANDS + BANDS]) * np.uint32(0x9E3779B1)  # equal numbers in different bands don't meet
    return prints, used.sum(axis=1), (bands ^ bands >> np.uint32(16))[used].view(np.int32)


def line_prints(texts: Iterable[str | None]) -> tuple[list[int], list[int], list[int], np.ndarray, np.ndarray, np.ndarray]:
    """Of all lines with two words or more: how many there are up to each text's end, line numbers, hashes of the words, and what :func:`_min_hashes` gives."""
    stops, numbers, keys, held, letters = [], [], [], [], 0
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32))]
    for text in texts:
        for number, line in enumerate((text or "").lower().split("\n")):
            own = [w for token in line.split() if (w := token.strip(EDGES))]
            if len(own) >= LEAST_WORDS:
                held.append(" ".join(own))
                numbers.append(number)
                keys.append(xxhash.xxh3_64_intdigest(held[-1].encode("utf-8", "surrogatepass")) - (1 << 63))
                letters += len(held[-1])
                if letters >= HASHED_LETTERS:
                    found.append(_min_hashes(held))
                    held, letters = [], 0
        stops.append(len(numbers))
    if held:
        found.append(_min_hashes(held))
    return stops, numbers, keys, *map(np.concatenate, zip(*found))


def _prints(texts: pa.Array) -> pa.Array:
    stops, numbers, keys, prints, counts, bands = line_prints(text.as_py() for text in texts)
    lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(bands))
    fields = [pa.array(numbers, pa.int32()), pa.array(keys, pa.int64()), pa.array(prints), lists]
    return pa.ListArray.from_arrays(pa.array([0, *stops], pa.int32()), pa.StructArray.from_arrays(fields, ["line", "key", "print", "bands"]))


def edit_distance(a: str, b: str, most: float = float("inf")) -> int:
    """Levenshtein distance, or some number above ``most`` if it is larger; a whole column of the table is one pair of large integers."""
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    a, b = a[start:], b[start:]
    end = next((i for i, (x, y) in enumerate(zip(reversed(a), reversed(b))) if x != y), min(len(a), len(b)))
    a, b = a[:len(a) - end], b[:len(b) - end]
    if not a or not b:
        return len(a) + len(b)
    where: dict[str, int] = {}
    for i, x in enumerate(a):
        where[x] = where.get(x, 0) | 1 << i
    full, top, distance = (1 << len(a)) - 1, 1 << (len(a) - 1), len(a)
    rises, falls = full, 0  # where the column grows or shrinks by one from a row to the next
    for left, y in zip(range(len(b) - 1, -1, -1), b):
        same = where.get(y, 0)
        level = (((same & rises) + rises) ^ rises) | same | falls
        up, down = falls | ~(level | rises) & full, rises & level
        distance += bool(up & top) - bool(down & top)
        if distance - left > most:  # each row left takes off one at most
            return distance - left
        up, down = (up << 1 | 1) & full, (down << 1) & full
        rises, falls = down | ~(level | up) & full, up & level
        if not left & 31:  # the way to the end leaves the diagonal by no more than the lengths differ
            done = len(b) - left
            upper = (1 << done) - 1
            least = done + (rises & upper).bit_count() - (falls & upper).bit_count() - abs(len(a) - len(b))
            if done <= len(a) and least > most:
                return least
    return distance


def replaced_letters(a: str, b: str, most: float) -> float:
    """How many letters it takes to turn one text into the other by whole words, at most a few at a time: never less than the edit distance."""
    own, other = a.split(" "), b.split(" ")
    n, m, i, j, letters = len(own), len(other), 0, 0, 0
    own += [None] * SKIPPED_WORDS * 2  # so that the ends meet
    other += [None] * SKIPPED_WORDS * 2
    while (i < n or j < m) and letters <= most:
        if own[i] == other[j]:
            i, j = i + 1, j + 1
            continue
        for x, y in SKIPS:
            if own[i + x] == other[j + y] and own[i + x + 1] == other[j + y + 1]:
                break
        else:
            return float("inf")
        letters += max(sum(map(len, own[i:i + x])) + x, sum(map(len, other[j:j + y])) + y)
        i, j = i + x, j + y
    return letters


def alike(a: str, b: str, similarity: float) -> bool:
    """Whether the edit distance is at most ``1 - similarity`` of the longer text."""
    most = (1 - similarity) * max(len(a), len(b)) + 1e-9
    return abs(len(a) - len(b)) <= most and (replaced_letters(a, b, most) <= most or edit_distance(a, b, most) <= most)


def _whole_buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by bucket in larger pieces that don't cut a bucket."""
    held, count = [], 0
    for batch in batches:
        held.append(batch)
        count += len(batch)
        if count >= BATCH_ROWS:
            rows = pd.concat(held, ignore_index=True)
            whole = int(np.searchsorted(rows["bucket"].to_numpy(), rows["bucket"].iloc[-1]))
            yield rows.iloc[:whole]
            held, count = [rows.iloc[whole:]], len(rows) - whole
    if held:
        yield pd.concat(held, ignore_index=True)


def _neighbours(bucket: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Groups of close prints in each bucket, named by their members, so that a group met in several buckets is the same; larger ones have lower names."""
    group = bucket_components(bucket, prints, MOST_BITS)
    mixed = prints.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    names = np.zeros(len(prints), np.uint64)
    np.add.at(names, group, mixed ^ mixed >> np.uint64(32))
    sizes = np.bincount(group, minlength=len(prints))
    names = names >> np.uint64(14) | (8191 - np.minimum(sizes, 8191)).astype(np.uint64) << np.uint64(50)
    near = sizes[group] > 1
    return names[group[near]].view(np.int64), prints[near]


def _with_neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in _whole_buckets(batches):
        yield pd.DataFrame(dict(zip(("bucket", "print"), _neighbours(rows["bucket"].to_numpy(), rows["print"].to_numpy()))))


def _sorted_once(bands: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of band and print in order, without repeats."""
    order = np.lexsort((prints, bands))
    bands, prints = bands[order], prints[order]
    new = np.ones(len(bands), bool)
    new[1:] = (bands[1:] != bands[:-1]) | (prints[1:] != prints[:-1])
    return bands[new], prints[new]


def _dealt(parts: int):
    """Deals the bands of many lines out to ``parts`` by their value, as a few long rows of packed numbers."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("bands")
            bands, prints = _sorted_once(lists.flatten().to_numpy().view(np.uint32), np.repeat(batch.column("print").to_numpy(), lists.value_lengths().to_numpy()))
            part = (bands.astype(np.uint64) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)
            first = np.flatnonzero(np.diff(part, prepend=-1))
            ends = np.append(first, len(part)).astype(np.int32)
            packed = [pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends * x.itemsize), pa.py_buffer(x)]) for x in (bands, prints)]
            yield pa.RecordBatch.from_arrays([pa.array(part[first]), *packed], ["part", "bands", "prints"])

    return deal


def _met(most: int):
    """Groups of close prints among all bands of one part; buckets of over ``most`` prints are given back whole, marked as open."""

    def groups(part: pa.Table) -> pa.Table:
        bands, prints = (np.frombuffer(b"".join(part[c].to_pylist()), kind) for c, kind in (("bands", np.uint32), ("prints", np.int64)))
        bands, prints = _sorted_once(bands, prints)
        _, bucket, sizes = np.unique(bands, return_inverse=True, return_counts=True)
        size = sizes[bucket]
        order = np.flatnonzero(size > 1)
        order = order[np.argsort(size[order], kind="stable")]  # buckets of a size lie together and are compared in as few steps as they need
        bands, prints, size = bands[order], prints[order], size[order]
        bucket = np.cumsum(np.diff(bands, prepend=bands[:1]) != 0)
        small, at, found = int(np.searchsorted(size, most, "right")), 0, []
        while at < small:
            end = min(small, int(np.searchsorted(bucket, bucket[min(at + BATCH_ROWS, small) - 1], "right")))
            found.append(_neighbours(bucket[at:end], prints[at:end]))
            at = end
        names, near = map(np.concatenate, zip((np.zeros(0, np.int64), np.zeros(0, np.int64)), *found))
        open_ = np.arange(len(names) + len(bands) - small) >= len(names)
        return pa.table({"bucket": np.append(names, bands[small:].astype(np.int64)), "print": np.append(near, prints[small:]), "open": open_})

    return groups


def _verified(similarity: float):
    """Links between lines of a bucket that are alike. Lines with different prints are compared in the first of their common ``groups`` only, and in large ones."""

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _whole_buckets(batches):
            keys, texts, names, bucket = rows["key"].tolist(), rows["text"].tolist(), rows["bucket"].tolist(), rows["bucket"].to_numpy()
            large = np.searchsorted(bucket, bucket, "right") - np.searchsorted(bucket, bucket) > LOOKED_UP
            groups = [None if g is None or big else frozenset(g.tolist()) for g, big in zip(rows["groups"], large.tolist())]
            prints, equal = rows["print"].to_numpy().view(np.uint64), rows["groups"].isna().to_numpy()
            sizes, group = np.fromiter(map(len, texts), np.int64, len(texts)), np.arange(len(rows))

            def root(i: int) -> int:
                while group[i] != i:
                    group[i] = i = group[group[i]]
                return int(i)

            last = np.searchsorted(bucket, bucket, "right") - np.arange(len(bucket))
            for lag in range(1, int(last.max(initial=0))):
                left = np.flatnonzero(last > lag)
                left = left[group[left] != group[left + lag]]
                bits = np.bitwise_count(prints[left] ^ prints[left + lag])
                left = left[(bits <= MOST_BITS) & ((bits == 0) == equal[left])]
                longer = np.maximum(sizes[left], sizes[left + lag])
                left = left[np.abs(sizes[left] - sizes[left + lag]) <= (1 - similarity) * longer + 1e-9]
                linked = False
                for a in left.tolist():
                    b = a + lag
                    if (groups[a] is None or min(groups[a] & groups[b]) == names[a]) and (x := root(a)) != (y := root(b)) and alike(texts[a], texts[b], similarity):
                        group[max(x, y)], linked = min(x, y), True
                while linked:  # every line points at its group's first one
                    above = group[group]
                    linked = bool((above != group).any())
                    group[:] = above
            found = [(keys[i], keys[root(i)]) for i in np.flatnonzero(group != np.arange(len(group))).tolist()]
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return links


def _picked_lines(texts: pa.Array, wanted: pa.Array) -> pa.Array:
    """The wanted lines of each text as words; only these are held as Python objects."""
    rows = wanted.flatten()
    numbers, found = iter(rows.field("line").to_numpy()), []
    for text, count in zip(texts, wanted.value_lengths().to_pylist()):
        own = (text.as_py() or "").split("\n")
        found += [" ".join(words(own[n])) if n < len(own) else "" for n in islice(numbers, count)]
    fields = [rows.field("key"), rows.field("print"), pa.array(found, pa.string())]
    ends = np.append(0, np.cumsum(wanted.value_lengths().to_numpy()))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(fields, ["key", "print", "text"]))


def close_prints(lines: DataFrame) -> DataFrame:
    """``(bucket, print)``: groups of close prints among lines that share a band, each in a bucket of its own."""
    bands = lines.agg(F.sum(F.size("bands"))).first()[0] or 0
    dealt = lines.select("print", "bands").mapInArrow(_dealt(bands // PART_BANDS + 1), "part int, bands binary, prints binary")
    met = stored(dealt.groupBy("part").applyInArrow(_met(BUCKET_ROWS), "bucket long, print long, open boolean"))
    near, large = met.where(~F.col("open")).drop("open"), met.where("open").drop("open")
    if not large.isEmpty():
        large = split_buckets(large, "bucket", "print", BUCKET_ROWS).select("bucket", "print")
        near = near.unionByName(large.repartition("bucket").sortWithinPartitions("bucket").mapInPandas(_with_neighbours, "bucket long, print long"))
    return near.distinct()


def similar_lines(docs: DataFrame, lines: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """Links ``(a, b)`` between keys of distinct lines; ``lines`` has ``print, bands``, ``classes`` has ``key, print`` and where each occurs first."""
    shared = broadcast_if_short(classes.groupBy("print").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("print"))
    near = close_prints(lines).groupBy("print").agg(F.collect_list("bucket").alias("groups"))
    alike_prints = classes.select("print", "key").join(shared, "print")
    same = split_buckets(alike_prints.select(F.xxhash64("print").alias("bucket"), "key"), "bucket", "key", BUCKET_ROWS)
    same = same.groupBy("key").agg(F.collect_set("bucket").alias("same"))
    met = classes.join(near, "print", "left").join(same, "key", "left").where(F.col("groups").isNotNull() | F.col("same").isNotNull())
    met = cut_lineage(met.select("key", "print", "first", "groups", "same"))
    wanted = met.select("key", "print", "first.*")
    lines = broadcast_if_short(wanted.groupBy("id").agg(F.collect_list(F.struct("line", "key", "print")).alias("wanted")), BROADCAST_DOCS)

    picked = F.arrow_udf(_picked_lines, "array<struct<key:long,print:long,text:string>>")
    texts = docs.join(lines, docs["id"].eqNullSafe(lines["id"])).select(F.explode(picked("text", "wanted")).alias("l")).select("l.*").dropDuplicates(["key"])
    none = F.lit(None).cast("array<long>")
    buckets = F.concat(
        F.transform(F.coalesce("groups", F.array().cast("array<long>")), lambda b: F.struct(b.alias("bucket"), F.col("groups").alias("groups"))),
        F.transform(F.coalesce("same", F.array().cast("array<long>")), lambda b: F.struct(b.alias("bucket"), none.alias("groups"))),
    )
    rows = met.select("key", "groups", "same").join(texts, "key").select("key", "print", "text", F.explode(buckets).alias("b")).select("b.*", "key", "print", "text")
    return rows.repartition("bucket").sortWithinPartitions("bucket").mapInPandas(_verified(similarity), "a long, b long")


def _drop_lines(texts: pa.Array, removed: pa.Array) -> pa.Array:
    kept = []
    for text, numbers in zip(texts, removed):
        if text.is_valid:
            gone = set(numbers.as_py())
            kept.append("\n".join(line for i, line in enumerate(text.as_py().split("\n")) if i not in gone))
        else:
            kept.append(None)
    return pa.array(kept, pa.string())


def drop_duplicate_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8) -> DataFrame:
    """``docs`` with duplicate lines taken out of ``text_col``, and the long column ``removed_lines``.

    Lines with fewer than two words stay, since they carry structure rather
    than text. A text that loses all its lines becomes empty; NULL stays NULL.
    Rows with the same id count as one document, whose lines are numbered
    alike. A column already named ``removed_lines`` is replaced.
    """
    prints = F.arrow_udf(_prints, "array<struct<line:int,key:long,print:long,bands:array<int>>>")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    lines = stored(texts.select("id", F.explode(prints("text")).alias("l")).select("id", "l.*"))
    classes = stored(lines.groupBy("key", "print").agg(F.min(F.struct("id", "line")).alias("first"), F.count(F.lit(1)).alias("n")))
    groups = connected_components(similar_lines(texts, lines, classes, similarity)).withColumnRenamed("node", "key")
    linked = classes.join(groups, "key", "left")
    several = linked.where(F.col("component").isNull() & (F.col("n") > 1)).select("key", "print", F.col("first").alias("kept"))
    near = linked.where(F.col("component").isNotNull())
    kept = near.groupBy("component").agg(F.min("first").alias("kept"))
    several = several.unionByName(near.join(kept, "component").select("key", "print", "kept"))
    gone = lines.join(several, ["key", "print"]).where(~F.struct("id", "line").eqNullSafe(F.col("kept")))
    removed = gone.groupBy("id").agg(F.collect_set("line").alias("gone"))
    row = F.col("row")  # the columns of docs stay apart, whatever their names
    joined = docs.drop("removed_lines").select(F.struct("*").alias("row")).join(removed, row.getField(id_col).eqNullSafe(F.col("id")), "left")
    changed, text = F.col("gone").isNotNull(), row.getField(text_col)
    joined = joined.withColumn("cut", F.arrow_udf(_drop_lines, "string")(F.when(changed, text), "gone"))
    return joined.select(
        *[F.when(changed, F.col("cut")).otherwise(text).alias(c) if c == text_col else row.getField(c).alias(c) for c in docs.columns if c != "removed_lines"],
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("removed_lines"),
    )
