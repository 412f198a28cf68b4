"""Short codes for vectors: each part of a vector becomes the index of its nearest codebook entry.

The codebooks come from a few rounds of k-means over all rows, one codebook for
each part. Between rounds every part keeps its closest entries in order, with a
lower bound on the distance to each and one more bound for all entries beyond
them. When the entries have moved, the bounds shrink by as much, and most parts
are settled by their bounds alone. The others are compared in whole numbers
with the few entries within reach, or with all where the outer bound is
reached. How many entries are kept adapts to how many had to be looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadwright.llm.vectors import matrix, whole_vectors
from loadwright.session import fresh_folder

#: Of the parts of a batch, this share must be settled by the entries kept; the rest may need a full search.
SETTLED = 0.98


def number_type(largest: int, size: int, entries: int) -> type:
    """Floating-point numbers where they hold ``distance * entries`` exactly, for their speed, else whole ones."""
    return np.float64 if size * (2 * largest) ** 2 * entries < 2**53 else np.int64


def closest(x: np.ndarray, book: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` closest entries of every row, ties to the lower index, and their distances with that of the next one."""
    entries = len(book)
    ranks = ((x * x).sum(1)[:, None] - 2 * (x @ book.T) + (book * book).sum(1)) * entries + np.arange(entries)
    if count < entries:
        ranks = np.partition(ranks, count, axis=1)[:, : count + 1]
    ranks = np.sort(ranks, axis=1).astype(np.int64)
    low = np.sqrt(ranks // entries)
    return ranks[:, :count] % entries, low if count < entries else np.pad(low, ((0, 0), (0, 1)), constant_values=np.inf)


class Bounds:
    """The closest entries of one part position for a batch of rows: ``near``, and ``low``, which has one column more."""

    def __init__(self, near: np.ndarray, low: np.ndarray):
        self.near, self.low = near, low
        self.looked_at = np.zeros(len(near), np.int64)

    @classmethod
    def search(cls, x: np.ndarray, book: np.ndarray, count: int) -> Bounds:
        return cls(*closest(x, book, min(count, len(book))))

    def follow(self, x: np.ndarray, book: np.ndarray, drift: np.ndarray) -> None:
        """Find the nearest entries again after each has moved by its ``drift``."""
        count, entries = self.near.shape[1], len(book)
        moved = np.concatenate([drift[self.near], np.full((len(x), 1), drift.max())], axis=1)
        low = np.maximum(self.low - moved * (1 + 1e-9), 0)
        self.low = low = np.minimum.accumulate(low[:, ::-1], axis=1)[:, ::-1]
        reach = np.sqrt(((x - book[self.near[:, 0]]) ** 2).sum(1)) * (1 + 1e-9)
        self.looked_at = (low <= reach[:, None]).sum(1).clip(1)
        some = np.flatnonzero((self.looked_at > 1) & (self.looked_at <= count))
        if len(some):
            near = self.near[some]
            ranks = np.sort((((x[some, None] - book[near]) ** 2).sum(2) * entries + near).astype(np.int64), axis=1)
            self.near[some], self.low[some, :count] = ranks % entries, np.sqrt(ranks // entries)
        rest = np.flatnonzero(self.looked_at > count)
        if len(rest):
            self.near[rest], self.low[rest] = closest(x[rest], book, count)

    def errors(self, x: np.ndarray, book: np.ndarray) -> np.ndarray:
        return ((x - book[self.near[:, 0]]) ** 2).sum(1).astype(np.int64)


def pack(parts: list[Bounds], count: int) -> pa.Array:
    """The ``count`` closest entries of every part with their bounds, one value a row; bounds are rounded down to two bytes."""
    near = np.concatenate([p.near[:, :count] for p in parts], axis=1).astype(np.uint8)
    low = np.concatenate([np.minimum.accumulate(p.low[:, ::-1], axis=1)[:, ::-1][:, : count + 1] for p in parts], axis=1)
    low = np.where(low < 0.001, 0, np.minimum(low * (1 - 2**-10), 65504)).astype(np.float16)
    rows = np.concatenate([near, low.view(np.uint8)], axis=1)
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(rows.shape[1]), len(rows), [None, pa.py_buffer(rows.tobytes())]).cast(pa.binary())


def unpack(state: pa.Array, parts: int) -> Iterator[tuple[np.ndarray, list[Bounds]]]:
    """Row numbers and bounds of the rows that keep equally many entries."""
    widths = pc.binary_length(state).to_numpy()
    for width in np.unique(widths):
        places, count = np.flatnonzero(widths == width), (int(width) // parts - 2) // 3
        rows = np.frombuffer(b"".join(state.take(pa.array(places)).to_pylist()), np.uint8).reshape(len(places), -1)
        near = rows[:, : parts * count].reshape(-1, parts, count).astype(np.int64)
        low = np.ascontiguousarray(rows[:, parts * count :]).view(np.float16).reshape(-1, parts, count + 1).astype(np.float64)
        yield places, [Bounds(near[:, p].copy(), low[:, p]) for p in range(parts)]


def assign(df: DataFrame, books: np.ndarray, drifts: np.ndarray | None, last: bool) -> DataFrame:
    """Every row with its nearest entries.

    The last time that is ``code`` and ``error``. Before, it is ``v`` and its
    ``state``, and one row a task with the ``sums`` and counts of its parts for each entry.
    """
    parts, entries, size = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, empty = np.zeros((parts, entries, size + 1), np.int64), None
        for batch in batches:
            empty = batch.slice(0, 0)
            batch_groups = unpack(batch["state"], parts) if drifts is not None else [(np.arange(len(batch)), None)]
            for places, bounds in batch_groups if len(batch) else ():
                rows = batch.take(pa.array(places))
                whole = matrix(rows["v"])
                kind = number_type(int(max(np.abs(whole).max(), np.abs(books).max())), size, entries)
                x, near = whole.reshape(len(rows), parts, size).astype(kind), books.astype(kind)
                if bounds is None:
                    bounds = [Bounds.search(x[:, p], near[p], max(1, entries // 8)) for p in range(parts)]
                else:
                    for p, part in enumerate(bounds):
                        part.follow(x[:, p], near[p], drifts[p])
                codes = np.stack([part.near[:, 0] for part in bounds], axis=1)
                if last:
                    errors = sum(part.errors(x[:, p], near[p]) for p, part in enumerate(bounds))
                    code = pa.array([row.tobytes() for row in codes.astype(np.uint8)], pa.binary())
                    yield pa.record_batch([rows["vec_id"], rows["label"], code, pa.array(errors)], ["vec_id", "label", "code", "error"])
                    continue
                for p in range(parts):
                    for i in range(size):
                        sums[p, :, i] += np.bincount(codes[:, p], x[:, p, i], entries).astype(np.int64)
                    sums[p, :, size] += np.bincount(codes[:, p], minlength=entries)
                kept = bounds[0].near.shape[1]
                if drifts is not None:
                    kept = min(kept, int(np.quantile([part.looked_at for part in bounds], SETTLED)) + 1)
                none = pa.nulls(len(rows), pa.list_(pa.int64()))
                yield pa.record_batch([rows["vec_id"], rows["label"], rows["v"], pack(bounds, kept), none], names)
        if empty is not None and not last:
            found = [pa.nulls(1, empty.schema.field(name).type) for name in names[:3]]
            yield pa.record_batch([*found, pa.nulls(1, pa.binary()), pa.array([sums.ravel().tolist()], pa.list_(pa.int64()))], names)

    names = ["vec_id", "label", "v", "state", "sums"]
    kept = [T.StructField(name, df.schema[name].dataType) for name in ("vec_id", "label")]
    if last:
        return df.mapInArrow(run, T.StructType(kept).add("code", "binary").add("error", "long"))
    return df.mapInArrow(run, T.StructType(kept).add("v", T.ArrayType(T.IntegerType())).add("state", "binary").add("sums", T.ArrayType(T.LongType())))


def compress(df: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, vector: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Code every vector: ``vec_id``, ``label``, ``code`` (one byte a part), ``error`` (squared distance), and the codebooks.

    Codebooks start as the vectors with the ``entries`` (at most 256) smallest
    ``vec_id`` and are moved to the rounded-down means of their parts in each
    round; an unused entry stays. Ties go to the lower index. Rows without a
    usable vector (see :func:`whole_vectors`) or with one of another length than
    the first have no code and are left out. Rows that share an id are coded
    each. What reaches the driver is as large as the codebooks.
    """
    spark = df.sparkSession
    rows = whole_vectors(df, vector, ["vec_id", "label"])
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "v").select("v").limit(entries).collect()
    first = [row.v for row in first if len(row.v) == len(first[0].v)]
    if first and len(first[0]) % parts:
        raise ValueError(f"vectors of {len(first[0])} components can't be cut into {parts} equal parts")
    books = np.array(first, np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2) if first else np.zeros((parts, 1, 1), np.int64)
    rows, drifts = rows.where(F.size("v") == parts * books.shape[2]), None
    for _ in range(rounds):
        folder = fresh_folder(spark, "vector-codes")
        assign(rows, books, drifts, last=False).write.parquet(folder)
        stored, total = spark.read.parquet(folder), np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for place, value in stored.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col")).collect():
            total.flat[place] = value
        sums, counts = total[:, :, :-1], total[:, :, -1:]
        moved = np.where(counts > 0, sums // np.maximum(counts, 1), books)
        drifts, books = np.sqrt(((moved - books) ** 2).sum(2)), moved
        rows = stored.where(F.col("state").isNotNull()).drop("sums")
    return assign(rows, books, drifts, last=True), books
