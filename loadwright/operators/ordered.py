"""Order statistics per group that stay parallel when one group is huge.

A window ``partitionBy(group).orderBy(x)`` sends a whole group to one task,
and an exact ``percentile`` aggregate keeps a group's values in one buffer.
Here rows are instead range-partitioned on ``(group, x)``: a large group
spreads over many partitions in order. Each partition is tagged with its id
and materialized, the sizes of the partitions' pieces of each group are
summed in a small table (at most one row per group and partition), and a
row's rank or running total is its offset from the earlier pieces plus its
position within its own piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadwright.session import cut_lineage

PID = "_piece"


def _tag(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    return cut_lineage(df.repartitionByRange(*keys, order).withColumn(PID, F.spark_partition_id()))


def _join_pieces(tagged: DataFrame, pieces: DataFrame, keys: list[str]) -> DataFrame:
    renamed = pieces.select(*[F.col(k).alias(f"_g{i}") for i, k in enumerate(keys)], *[c for c in pieces.columns if c not in keys])
    cond = tagged[PID] == renamed[PID]
    for i, k in enumerate(keys):
        cond = cond & tagged[k].eqNullSafe(renamed[f"_g{i}"])
    return tagged.join(renamed, cond).drop(renamed[PID]).drop(*[f"_g{i}" for i in range(len(keys))])


def running_total(df: DataFrame, keys: list[str], order: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows of the same group up to this row by ``order``.

    ``order`` must be unique within a group (aggregate first if it is not).
    """
    tagged = _tag(df, keys, order)
    pieces = tagged.groupBy(*keys, PID).agg(F.sum(value).alias("_piece_sum"))
    earlier = Window.partitionBy(*keys).orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select(*keys, PID, F.coalesce(F.sum("_piece_sum").over(earlier), F.lit(0)).alias("_offset"))
    local = Window.partitionBy(*keys, PID).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        _join_pieces(tagged, pieces, keys)
        .withColumn(out, F.col("_offset") + F.sum(value).over(local))
        .drop("_offset", PID)
    )


def exact_quantiles(
    df: DataFrame, keys: list[str], value: str, quantiles: list[float], names: list[str]
) -> DataFrame:
    """Per group: ``n`` (non-NULL values) and each exact quantile as column ``names[i]``.

    A quantile ``q`` is the linear interpolation at 0-based rank ``q * (n - 1)``
    of the sorted values, as ``percentile`` computes it, without holding any
    group's values in one place.
    """
    values = df.select(*keys, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    tagged = _tag(values, keys, "_v")
    pieces = tagged.groupBy(*keys, PID).agg(F.count(F.lit(1)).alias("_c"))
    earlier = Window.partitionBy(*keys).orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select(
        *keys, PID,
        F.coalesce(F.sum("_c").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_c").over(Window.partitionBy(*keys)).alias("n"),
    )
    local = Window.partitionBy(*keys, PID).orderBy("_v")
    ranked = _join_pieces(tagged, pieces, keys).withColumn("_rank", F.col("_offset") + F.row_number().over(local) - 1)

    def position(q: float) -> Column:
        return F.lit(q) * (F.col("n") - 1)

    wanted = F.lit(False)
    for q in quantiles:
        wanted = wanted | (F.col("_rank") == F.floor(position(q))) | (F.col("_rank") == F.ceil(position(q)))
    picked = ranked.where(wanted)
    aggs = [F.first("n").alias("n")]
    for i, q in enumerate(quantiles):
        aggs.append(F.max(F.when(F.col("_rank") == F.floor(position(q)), F.col("_v"))).alias(f"_lo{i}"))
        aggs.append(F.max(F.when(F.col("_rank") == F.ceil(position(q)), F.col("_v"))).alias(f"_hi{i}"))
        aggs.append(F.first(position(q) - F.floor(position(q))).alias(f"_f{i}"))
    per_group = picked.groupBy(*keys).agg(*aggs)
    return per_group.select(
        *keys, "n",
        *[
            (F.col(f"_lo{i}") + (F.col(f"_hi{i}") - F.col(f"_lo{i}")) * F.col(f"_f{i}")).alias(name)
            for i, name in enumerate(names)
        ],
    )


def tag_pieces(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """``df`` range-partitioned on ``(keys, order)``, each row tagged with its piece, materialized."""
    return _tag(df, keys, order)


def join_pieces(tagged: DataFrame, pieces: DataFrame, keys: list[str]) -> DataFrame:
    """Join per-piece values (one row per group and piece) to the rows of that piece."""
    return _join_pieces(tagged, pieces, keys)


def rank_in_group(df: DataFrame, keys: list[str], order: str, out: str = "_rank") -> DataFrame:
    """Add ``out``: 0-based position of each row within its group by ``order`` (ties broken arbitrarily).

    With a rank, "the previous row" or "the last k rows" of a group become
    equi-joins on ``(keys, rank - j)``, whose keys are unique, so no group
    ends up in one task. The ranked rows are materialized, so every later use
    sees the same ranks even where ties could be numbered either way.
    """
    tagged = _tag(df, keys, order)
    pieces = tagged.groupBy(*keys, PID).agg(F.count(F.lit(1)).alias("_c"))
    earlier = Window.partitionBy(*keys).orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select(*keys, PID, F.coalesce(F.sum("_c").over(earlier), F.lit(0)).alias("_offset"))
    local = Window.partitionBy(*keys, PID).orderBy(order)
    return cut_lineage(
        _join_pieces(tagged, pieces, keys)
        .withColumn(out, F.col("_offset") + F.row_number().over(local) - 1)
        .drop("_offset", PID)
    )


def preceding_rows(ranked: DataFrame, keys: list[str], rank: str, depth: int, columns: list[str]) -> DataFrame:
    """For each row, the ``columns`` of the up to ``depth`` rows just before it in its group.

    Returns one row per (row, earlier row) pair with ``_back`` = 1..depth: the
    rank of the earlier row is ``rank - _back``. Output grows by at most
    ``depth`` rows per input row.
    """
    wanted = ranked.select(*keys, F.col(rank).alias("_self"), F.explode(F.sequence(F.lit(1), F.lit(depth))).alias("_back"))
    wanted = wanted.withColumn("_other", F.col("_self") - F.col("_back")).where(F.col("_other") >= 0)
    earlier = ranked.select(*keys, F.col(rank).alias("_other"), *[F.col(c).alias(f"_prev_{c}") for c in columns])
    cond = (wanted["_other"] == earlier["_other"])
    for k in keys:
        cond = cond & wanted[k].eqNullSafe(earlier[k])
    return wanted.join(earlier, cond).select(
        *[wanted[k] for k in keys], "_self", "_back", *[f"_prev_{c}" for c in columns]
    )
