"""Hard negatives: rows of other labels that score almost as high with an anchor as its closest rows of the same label.

Scores are inner products. Anchors and rows meet in the cells of a grid, each
small enough for one task. A cell joins them above a threshold of each anchor:
every dimension lists the anchors it matters to, and an anchor isn't listed
where the norm of what is left of it can't reach its threshold alone. Scores
are added up dimension by dimension, and pairs drop out once the remaining
norms are too short. Thresholds start high and are lowered only for anchors
whose windows haven't filled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadwright.llm.vectors import matrix, whole_vectors
from loadwright.session import fresh_folder

#: Most rows and anchors in one cell of the grid, and the fewest rows worth a cell of their own.
CELL_ROWS, CELL_ANCHORS, FEW_ROWS = 1 << 19, 1 << 17, 1 << 12
#: Rows and anchors whose scores are in memory at once.
BLOCK = 1 << 11
#: Dimensions added up at once.
STEP = 16
#: How many times more rows each lower threshold is expected to let through.
LOWER = 4
ANY_SCORE = 1 << 62


def norms_left(vectors: np.ndarray) -> np.ndarray:
    """Norm of each vector from every dimension on, rounded up; 0 after the last."""
    squares = np.cumsum(vectors[:, ::-1].astype(np.float64) ** 2, axis=1)[:, ::-1]
    return np.sqrt(np.pad(squares, ((0, 0), (0, 1)))) * (1 + 1e-6)


class ThresholdIndex:
    """Anchors listed by dimension, to find the rows that reach each anchor's own threshold."""

    def __init__(self, anchors: np.ndarray, least: np.ndarray, longest: float):
        self.order = np.argsort(-(anchors.astype(np.float64) ** 2).sum(0), kind="stable")  # the telling dimensions come first
        left = norms_left(anchors[:, self.order])
        listed = -(-(left * longest >= least[:, None]).sum(1) // STEP) * STEP
        self.number = np.argsort(-listed, kind="stable")
        self.listed = listed[self.number].clip(max=anchors.shape[1])
        self.left, self.least, self.anchors = left[self.number], least[self.number], anchors[self.number]
        self.kind = np.float32 if longest * left[:, 0].max() < 2**24 else np.float64  # either holds the sums exactly
        self.lists = np.ascontiguousarray(self.anchors[:, self.order].T).astype(self.kind)

    def search(self, rows: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, anchor and score of every ``allowed[row, anchor]`` pair that reaches the anchor's threshold."""
        ordered, allowed = rows[:, self.order], allowed[:, self.number]
        left, partial = norms_left(ordered), np.zeros(allowed.shape, self.kind)
        ordered, size, start = ordered.astype(self.kind), rows.shape[1], 0
        for end in (size // 2 // STEP * STEP, size):
            for at in range(start, end, STEP):
                many = np.searchsorted(-self.listed, -at)
                stretch = slice(at, min(at + STEP, end))
                partial[:, :many] += ordered[:, stretch] @ self.lists[stretch, :many]
            done = np.minimum(self.listed, end)
            alive = allowed & (partial + left[:, done] * self.left[np.arange(len(done)), done] >= self.least)
            if np.count_nonzero(alive) * 32 < alive.size:
                break
            start = end
        row, place = np.nonzero(alive)
        score = np.empty(len(row), np.int64)
        for at in range(0, len(row), 1 << 16):
            part = slice(at, at + (1 << 16))
            score[part] = np.einsum("ij,ij->i", rows[row[part]], self.anchors[place[part]], dtype=np.int64)
        reached = score >= self.least[place]
        return row[reached], self.number[place[reached]], score[reached]


def first_of_each(group: np.ndarray, score: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores of each group, ties by the smaller id."""
    order = np.lexsort((ids, -score, group))
    sorted_group = group[order]
    return order[np.arange(len(order)) - np.searchsorted(sorted_group, sorted_group) < count]


def fill_windows(rows: dict[str, np.ndarray], anchors: dict[str, np.ndarray], same: bool, count: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The ``count`` highest-scoring rows in each of the anchors' windows: anchor id, window, row id, score.

    A window reaches from ``low`` to ``high``. Rows have the anchor's label if
    ``same``, else another; an anchor isn't found itself.
    """
    total, windows = len(rows["id"]), anchors["low"].shape[1]
    sample = slice(None, None, -(-total // BLOCK))
    longest = norms_left(rows["v"])[:, 0].max()

    def allowed(part: slice) -> np.ndarray:
        return ((rows["label"][part, None] == anchors["label"]) == same) & (rows["id"][part, None] != anchors["id"])

    scores = np.where(allowed(sample), rows["v"][sample].astype(np.float64) @ anchors["v"].T.astype(np.float64), -np.inf)
    scores = -np.sort(-scores, axis=0)
    above = np.stack([(scores > anchors["high"][:, w]).sum(0) for w in range(windows)], axis=1)
    step, open_windows = -(-2 * count * len(scores) // total), anchors["low"] <= anchors["high"]
    while open_windows.any():
        place = above + step - 1
        level = np.take_along_axis(scores.T, np.minimum(place, len(scores) - 1), axis=1)
        level = np.where((place < len(scores)) & (level > anchors["low"]), level, anchors["low"])
        some = np.flatnonzero(open_windows.any(1))
        index = ThresholdIndex(anchors["v"][some], np.where(open_windows, level, np.inf)[some].min(1), longest)
        found = [np.empty((4, 0), np.int64)]
        for start in range(0, total, BLOCK):
            part = slice(start, start + BLOCK)
            row, anchor, score = index.search(rows["v"][part], allowed(part)[:, some])
            row, anchor = row + start, some[anchor]
            for w in range(windows):
                inside = np.flatnonzero(open_windows[anchor, w] & (score >= anchors["low"][anchor, w]) & (score <= anchors["high"][anchor, w]))
                best = inside[first_of_each(anchor[inside], score[inside], rows["id"][row[inside]], count)]
                found.append(np.stack([anchor[best], np.full(len(best), w), rows["id"][row[best]], score[best]]))
        anchor, window, ids, score = np.concatenate(found, axis=1)
        # A row below the threshold may be missing, so a window counts as full only with rows above it.
        above_level = score >= level[anchor, window]
        filled = np.zeros_like(open_windows, np.int64)
        np.add.at(filled, (anchor[above_level], window[above_level]), 1)
        closed = open_windows & ((filled >= count) | (level <= anchors["low"]))
        ready = np.flatnonzero(closed[anchor, window])
        best = ready[first_of_each(anchor[ready] * windows + window[ready], score[ready], ids[ready], count)]
        yield anchors["id"][anchor[best]], window[best], ids[best], score[best]
        open_windows &= ~closed
        step *= LOWER


def search_cell(rows: pa.Table, anchors: pa.Table, same: bool, count: int) -> pa.Table:
    """What :func:`fill_windows` finds for all anchors of a cell, a block of anchors at a time."""
    names = ["anchor_id", "place", "id", "score"]
    empty = pa.table({name: pa.array([], pa.int32() if name == "place" else pa.int64()) for name in names})
    if not len(rows) or not len(anchors):
        return empty
    _, labels = np.unique(np.concatenate([rows["label"].to_numpy(), anchors["label"].to_numpy()]), return_inverse=True)
    sides = [{"id": t["id"].to_numpy(), "v": matrix(t["v"].combine_chunks())} for t in (rows, anchors)]
    sides[0]["label"], sides[1]["label"] = labels[: len(rows)], labels[len(rows) :]
    sides[1] |= {name: matrix(anchors[name].combine_chunks()) for name in ("low", "high")}
    found = [
        pa.table([pa.array(anchor), pa.array(place, pa.int32()), pa.array(ids), pa.array(score)], names)
        for start in range(0, len(anchors), BLOCK)
        for anchor, place, ids, score in fill_windows(sides[0], {k: v[start : start + BLOCK] for k, v in sides[1].items()}, same, count)
    ]
    return pa.concat_tables([empty, *found])


def meet(rows: DataFrame, anchors: DataFrame, grid: tuple[int, int], same: bool, count: int) -> DataFrame:
    """The ``count`` best rows for every anchor and window, with ``rank`` from 1.

    Rows are dealt to the grid's lines in turn and anchors to its columns by
    their id, so cells are of equal size whatever the labels or vectors.
    """
    lines, columns = grid
    line = F.monotonically_increasing_id() % lines
    dealt = rows.withColumn("line", line).withColumn("cell", F.explode(F.transform(F.sequence(F.lit(0), F.lit(columns - 1)), lambda c: c * lines + F.col("line"))))
    column = F.pmod(F.xxhash64("anchor_id"), F.lit(columns)) * lines
    wanted = anchors.withColumn("cell", F.explode(F.transform(F.sequence(F.lit(0), F.lit(lines - 1)), lambda r: column + r)))
    cells = dealt.select("cell", "id", "label", "v").groupBy("cell").cogroup(wanted.select("cell", F.col("anchor_id").alias("id"), "label", "v", "low", "high").groupBy("cell"))
    found = cells.applyInArrow(lambda a, b: search_cell(a, b, same, count), "anchor_id bigint, place int, id bigint, score bigint")
    best = Window.partitionBy("anchor_id", "place").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def mine_negatives(
    df: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, lowest: int = 80, highest: int = 100, vector: str = "embedding",
) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same label: the ``negatives`` best rows of other labels.

    A negative's score lies between ``lowest`` and ``highest`` percent of the
    positive's. Scores are inner products of the vectors in whole numbers (see
    :func:`whole_vectors`); ties go to the smaller ``vec_id``. Rows without a
    usable vector, a ``label`` or a ``vec_id`` take no part, nor do vectors
    shorter than the longest. Anchors that share a ``vec_id`` count once, as the
    one with the smallest vector; other rows that share one are found each.
    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    spark = df.sparkSession
    usable = df.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull()).withColumn("vec_id", F.col("vec_id").cast("long"))
    rows = whole_vectors(usable, vector, [F.col("vec_id").alias("id"), "label", is_anchor.alias("anchor")])
    sizes = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if("anchor").alias("anchors"), F.max(F.size("v")).alias("size")).first()
    rows = rows.where(F.size("v") == (sizes["size"] or 0))
    columns = max(1, -(-sizes["anchors"] // CELL_ANCHORS))
    busy = min(-(-spark.sparkContext.defaultParallelism // columns), -(-sizes["rows"] // FEW_ROWS))
    grid = max(1, busy, -(-sizes["rows"] // CELL_ROWS)), columns

    anchors = rows.where("anchor").groupBy("id").agg(F.min(F.struct("v", "label")).alias("a")).select(F.col("id").alias("anchor_id"), "a.v", "a.label")
    everything = anchors.withColumns({"low": F.array(F.lit(-ANY_SCORE)), "high": F.array(F.lit(ANY_SCORE))})
    folder = fresh_folder(spark, "positives")
    meet(rows, everything, grid, same=True, count=positives).write.parquet(folder)
    closest = spark.read.parquet(folder).select("anchor_id", (F.col("rank") - 1).alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))

    # Where there is no such positive, or its score is negative, the window is empty: from 1 to 0.
    scores = closest.where("positive_score >= 0").groupBy("anchor_id").agg(*[F.max(F.when(F.col("place") == p, F.col("positive_score"))).alias(f"_{p}") for p in range(positives)])
    low = F.array(*[F.coalesce(F.expr(f"(_{p} * {lowest} + 99) div 100"), F.lit(1)) for p in range(positives)])
    high = F.array(*[F.coalesce(F.expr(f"_{p} * {highest} div 100"), F.lit(0)) for p in range(positives)])
    windows = anchors.join(scores.select("anchor_id", low.alias("low"), high.alias("high")), "anchor_id")
    found = meet(rows, windows, grid, same=False, count=negatives)
    return found.join(closest, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
    )
