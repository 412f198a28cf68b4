"""Shards along a Hilbert curve through document metadata, for file pruning in every dimension.

Each metadata column is cut into equally filled steps, the steps are the
coordinates of a cell, and cells are ordered by a Hilbert curve, on which
neighbours stay close in all dimensions at once. Runs of that order are the
shards, so a shard's files span narrow ranges of every column and filters on
any of them skip most shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from loadwright.operators.ordered import rank_in_group, running_total

ACCURACY = 10_000


def hilbert_index(steps: list[Column], bits: int) -> Column:
    """Position on the Hilbert curve of a cell whose coordinates have ``bits`` bits each.

    From the coarsest bit down, the curve's entry corner and direction say in
    which order the ``2 ** n`` corners of a cell are visited. Both follow from
    Gray codes and are looked up in small arrays.
    """
    n = len(steps)
    size, gray = 1 << n, [i ^ i >> 1 for i in range(1 << n)]

    def table(values: list[int]) -> Column:
        return F.array(*map(F.lit, values))

    def turn(x: int, by: int) -> int:
        by %= n
        return (x << by | x >> (n - by)) & (size - 1)

    visit = table([gray.index(turn(x, -(d + 1))) for d in range(n) for x in range(size)])
    entry = [0] + [gray[2 * ((w - 1) // 2)] for w in range(1, size)]
    enter = table([turn(entry[w], d + 1) for d in range(n) for w in range(size)])
    along = [0] + [((w + w % 2) & -(w + w % 2)).bit_length() - 1 for w in range(1, size)]
    head = table([(d + along[w] % n + 1) % n for d in range(n) for w in range(size)])
    corners = F.array(*[
        sum((F.when(s.bitwiseAND(F.lit(1 << b)) != 0, 1 << i).otherwise(0) for i, s in enumerate(steps)), F.lit(0)) for b in reversed(range(bits))
    ])

    def step(state: Column, corner: Column) -> Column:
        order = F.get(visit, state["d"] * size + corner.bitwiseXOR(state["e"]))
        at = state["d"] * size + order
        return F.struct((state["h"] * size + order).alias("h"), state["e"].bitwiseXOR(F.get(enter, at)).alias("e"), F.get(head, at).alias("d"))

    start = F.struct(F.lit(0).cast("long").alias("h"), F.lit(0).alias("e"), F.lit(0).alias("d"))
    return F.aggregate(corners, start, step, lambda state: state["h"])


def equal_steps(rows: DataFrame, columns: list[str], bits: int) -> DataFrame:
    """Add ``_step_<column>``: which of ``2 ** bits`` equally filled ranges of the column a row is in; NULLs are in the first.

    Numbers are cut at quantiles of all rows. Other values are counted, and a
    value's step follows from the rows that sort before it.
    """
    count = 1 << bits
    for name in columns:
        column, step = F.col(name), f"_step_{name}"
        if isinstance(rows.schema[name].dataType, NumericType):
            cuts = rows.agg(F.percentile_approx(name, [i / count for i in range(1, count)], ACCURACY)).first()[0] or []
            rows = rows.withColumn(step, sum((F.when(column > F.lit(c), 1).otherwise(0) for c in cuts), F.lit(0)))
        else:
            counts = rows.where(column.isNotNull()).groupBy(column.alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
            total = counts.agg(F.sum("_n")).first()[0] or 1
            placed = running_total(counts, [], "_value", "_n", "_upto")
            placed = placed.select("_value", F.floor((F.col("_upto") - F.col("_n") / 2) * count / total).cast("int").alias(step))
            rows = rows.join(placed, rows[name] == placed["_value"], "left").drop("_value").withColumn(step, F.coalesce(step, F.lit(0)))
    return rows


def assign_shards(docs: DataFrame, shards: int, columns: list[str], id_col: str = "doc_id", text_col: str = "text", bits: int = 4) -> DataFrame:
    """``(id, size, text_crc32, shard, slot)``: every row in one of ``shards`` runs of the curve, row counts at most one apart.

    Equal texts take the place of the copy with the smallest id and so lie side by side;
    at most ``shards - 1`` groups of copies are cut in two. ``size`` is the text's
    UTF-8 length plus 16 bytes, ``slot`` the row's place in its shard.
    NULL texts count as empty, NULL metadata as lowest; repeated rows each get a slot.
    Only metadata and digests are shuffled, never texts.
    """
    text = F.coalesce(text_col, F.lit(""))
    meta = docs.select(
        F.col(id_col).alias("_id"), (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.unhex(F.md5(text.cast("binary"))).alias("_copy"), *[F.col(c).alias(f"_m{i}") for i, c in enumerate(columns)],
    )
    names = [f"_m{i}" for i in range(len(columns))]
    cells = equal_steps(meta, names, bits).withColumn("_cell", hilbert_index([F.col(f"_step_{c}") for c in names], bits))
    cells = cells.select("_id", "size", "text_crc32", "_copy", "_cell")
    copied = cells.groupBy("_copy").agg(F.count(F.lit(1)).alias("_n"), F.min(F.struct("_id", "_cell")).alias("_first")).where(F.col("_n") > 1)
    joined = cells.join(copied.select("_copy", F.col("_first._cell").alias("_shared")), "_copy", "left")
    placed = joined.select("_id", "size", "text_crc32", F.struct(F.coalesce("_shared", "_cell").alias("cell"), "_copy", "_id").alias("_place"))
    ranked = rank_in_group(placed, [], "_place")
    total = max(1, ranked.count())
    shard = F.expr(f"cast(_rank * {shards} div {total} as int)")
    first = F.expr(f"(cast(shard as bigint) * {total} + {shards - 1}) div {shards}")
    return ranked.withColumn("shard", shard).select(F.col("_id").alias(id_col), "size", "text_crc32", "shard", (F.col("_rank") - first).alias("slot"))


def write_shards(docs: DataFrame, assigned: DataFrame, path: str, id_col: str = "doc_id") -> None:
    """Write the rows of ``docs`` to one folder per shard, in slot order; ids must be unique."""
    placed = docs.join(assigned.select(id_col, "shard", "slot"), id_col)
    placed.repartition("shard").sortWithinPartitions("shard", "slot").drop("slot").write.partitionBy("shard").parquet(path)
