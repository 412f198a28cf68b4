"""Approximate summaries with bounded memory per group.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``) and
quantiles use Greenwald-Khanna summaries (``percentile_approx``). Both are
merged across partitions, so a group holding a large share of the rows costs
a fixed-size sketch, never a list of its values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.functions import floor_time, message_signature, name_key
from loadwright.operators.messages import error_messages
from loadwright.operators.run_analytics import succeeded_durations
from loadwright.session import cut_lineage

# Relative standard deviation of the distinct-count sketches (2%: a 10% error is five deviations).
DISTINCT_RSD = 0.02
# Quantile accuracy: rank error at most runs / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_packages(runs: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per folder: estimated distinct packages (project and package name) and executing accounts."""
    package = F.concat_ws("\u0000", name_key("project_name"), name_key("package_name"))
    return runs.groupBy("folder_name").agg(
        F.approx_count_distinct(package, rsd).cast("double").alias("packages_est"),
        F.approx_count_distinct("executed_as_name", rsd).cast("double").alias("accounts_est"),
    )


# Steps of the percentage grid read from each quantile summary.
RANK_GRID = 1000


def approx_duration_quantiles(
    runs: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per folder: exact succeeded-run count and approximate 50th, 90th and 99th percentile durations.

    Every estimate is an observed duration. ``percentile_approx`` at
    percentage ``g`` returns the element at 0-based rank ``ceil(g * n) - 1``,
    exactly while ``n`` is below ``accuracy``. The summary is read on a grid of
    percentages at the one nearest to rank ``q * (n - 1)``, which is off by at
    most ``n / RANK_GRID`` ranks and by none with up to that many runs. Memory
    per folder is the fixed-size summary.
    """
    grid = [j / RANK_GRID for j in range(RANK_GRID + 1)]
    percentages = F.array(*map(F.lit, grid))
    agg = succeeded_durations(runs).groupBy("folder_name").agg(
        F.count(F.lit(1)).alias("runs"), F.percentile_approx("duration_s", percentages, accuracy).alias("q")
    )
    n = F.col("runs")
    estimates = []
    for q in quantiles:
        nearest = F.round(F.lit(q) * (n - 1)).cast("long")
        slot = (F.floor(nearest * RANK_GRID / n) + 1).cast("int")
        estimates.append(F.col("q")[F.least(slot, F.lit(RANK_GRID))].alias(f"p{round(q * 100)}_s"))
    return agg.select("folder_name", "runs", *estimates)


def approx_top_error_messages(messages: DataFrame, support: float = 0.015) -> DataFrame:
    """Error signatures holding more than ``support`` of all error messages, with their counts.

    Counting per signature is a partial aggregation: each partition sends one
    row per signature it saw, so the shuffle is bounded by the number of
    signatures, not messages. The counts are therefore exact, which meets any
    error bound. The per-signature counts are materialized once; the total
    (one number) is summed from them.
    """
    counts = cut_lineage(
        error_messages(messages)
        .groupBy(message_signature("message").alias("signature"))
        .agg(F.count(F.lit(1)).alias("messages_est"))
    )
    total = counts.agg(F.sum("messages_est")).first()[0] or 0
    return counts.where(F.col("messages_est") > F.lit(support * total))


def sample_source_preview(df: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Bernoulli sample of a table read from files: each row is kept with probability ``fraction``.

    A hash of the seed, the row's file and its place there decides, so the same
    seed over the same files returns the same rows however the files are split.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    return df.where(F.pmod(place, F.lit(1 << 53)) < F.lit(int(fraction * (1 << 53))))


def message_volume_sketch(messages: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per hour of ``message_time``: exact message count and estimated distinct operations."""
    return messages.groupBy(floor_time("message_time", 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.approx_count_distinct("operation_id", rsd).cast("double").alias("operations_est"),
    )
