"""Where a series of runs changes its level, found by cutting it in two again and again.

How much a cut gains follows from sums over the runs before it. Those are
computed once, over range pieces, so a package with most of the runs is spread
over many tasks. Each round then finds the best cut of every open segment of
every series at once; only the segments' ends travel between rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadwright.functions.status import FAILED, SUCCEEDED
from loadwright.operators.ordered import PID, join_pieces, tag_pieces
from loadwright.operators.run_analytics import package_names, succeeded_durations
from loadwright.operators.runs import PACKAGE_COLUMNS, PACKAGE_KEY, with_package_key
from loadwright.session import cut_lineage

#: Gains closer than this are equal, and the earliest cut is made.
EQUAL_GAIN = 1e-9
SUMS = ["runs", "total", "squares"]


def _running_sums(series: DataFrame, keys: list[str], order: str, value: str) -> DataFrame:
    """``runs``, ``total`` and ``squares`` of each row's series up to that row; values are taken from the series' mean, for exact sums."""
    means = series.groupBy(*keys).agg(F.avg(value).alias("mean"))
    tagged = tag_pieces(series.join(means, keys).withColumn("off", F.col(value) - F.col("mean")), keys, order)
    amounts = [F.lit(1), F.col("off"), F.col("off") * F.col("off")]
    pieces = tagged.groupBy(*keys, PID).agg(*[F.sum(a).alias(f"_{s}") for a, s in zip(amounts, SUMS)])
    earlier = Window.partitionBy(*keys).orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select(*keys, PID, *[F.coalesce(F.sum(f"_{s}").over(earlier), F.lit(0)).alias(f"_{s}") for s in SUMS])
    local = Window.partitionBy(*keys, PID).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = [(F.col(f"_{s}") + F.sum(a).over(local)).alias(s) for a, s in zip(amounts, SUMS)]
    return join_pieces(tagged, pieces, keys).select(*keys, order, "mean", *sums)


def segment_levels(series: DataFrame, keys: list[str], order: str, value: str, shortest: int = 5, strength: float = 16.0) -> DataFrame:
    """Cut every series into segments of steady level: ``segment``, ``first``, ``last``, ``runs``, ``level``.

    A cut lowers a segment's squared deviations ``S`` by its gain ``g``. The best
    cut that leaves ``shortest`` runs on both sides is made if
    ``g * (n - 2) >= strength * (S - g)``, and both parts are looked at again.
    """
    rows = cut_lineage(_running_sums(series, keys, order, value))
    start = F.struct(*[F.lit(0).cast(rows.schema[s].dataType).alias(s) for s in SUMS])
    ends = rows.groupBy(*keys).agg(F.max(F.struct(*SUMS)).alias("to"))
    open_segments, closed = ends.select(*keys, start.alias("since"), "to"), []
    while True:
        open_segments = cut_lineage(open_segments)
        n = F.col("to.runs") - F.col("since.runs")

        def deviations(a: str, b: str):
            total, count = F.col(f"{b}.total") - F.col(f"{a}.total"), F.col(f"{b}.runs") - F.col(f"{a}.runs")
            return F.col(f"{b}.squares") - F.col(f"{a}.squares") - F.try_divide(total * total, count)

        cuts = rows.withColumn("at", F.struct(*SUMS)).drop(*SUMS, "mean").join(open_segments.where(n >= 2 * shortest), keys)
        inside = (F.col("at.runs") - F.col("since.runs") >= shortest) & (F.col("to.runs") - F.col("at.runs") >= shortest)
        gain = deviations("since", "to") - deviations("since", "at") - deviations("at", "to")
        gains = cuts.where(inside).select(*keys, F.col("since.runs").alias("begin"), "at", gain.alias("gain"))
        most = gains.groupBy(*keys, "begin").agg(F.max("gain").alias("most"))
        best = gains.join(most, [*keys, "begin"]).where(F.col("gain") >= F.col("most") - EQUAL_GAIN).groupBy(*keys, "begin").agg(F.min(F.struct("at", "gain")).alias("cut"))
        tried = open_segments.withColumn("begin", F.col("since.runs")).join(best, [*keys, "begin"], "left")
        g = F.col("cut.gain")
        made = F.coalesce((g > EQUAL_GAIN) & (g * (n - 2) >= strength * (deviations("since", "to") - g)), F.lit(False))
        tried = cut_lineage(tried.withColumn("made", made))
        closed.append(tried.where(~F.col("made")).select(*keys, "since", "to"))
        halves = F.array(F.struct("since", F.col("cut.at").alias("to")), F.struct(F.col("cut.at").alias("since"), "to"))
        open_segments = tried.where("made").select(*keys, F.explode(halves).alias("half")).select(*keys, "half.*")
        if open_segments.isEmpty():
            break
    segments = closed[0]
    for part in closed[1:]:
        segments = segments.unionAll(part)
    ids = rows.select(*keys, order, "mean", F.col("runs").alias("place"))
    at_ends = segments.withColumn("segment", F.row_number().over(Window.partitionBy(*keys).orderBy("since.runs")))
    runs = F.col("to.runs") - F.col("since.runs")
    wanted = at_ends.select(
        *keys, "segment", runs.alias("runs"), ((F.col("to.total") - F.col("since.total")) / runs).alias("off"),
        F.explode(F.array(F.col("since.runs") + 1, F.col("to.runs"))).alias("place"),
    )
    return wanted.join(ids, [*keys, "place"]).groupBy(*keys, "segment").agg(
        F.min(order).alias("first"), F.max(order).alias("last"), F.max("runs").alias("runs"), F.max(F.col("mean") + F.col("off")).alias("level"),
    )


def package_change_points(runs: DataFrame) -> DataFrame:
    """Segments of steady duration and of steady failure rate in every package's runs, in order of their ids.

    ``duration`` looks at logarithms of the succeeded runs' seconds, and its
    level is in seconds again; ``failures`` counts failed runs as 1, succeeded
    ones as 0.
    """
    timed = succeeded_durations(runs).where(F.col("duration_s") > 0).withColumns({"measure": F.lit("duration"), "value": F.log("duration_s")})
    decided = runs.where(F.col("status").isin(FAILED, SUCCEEDED)).withColumns({"measure": F.lit("failures"), "value": (F.col("status") == FAILED).cast("double")})
    columns = ["execution_id", *PACKAGE_COLUMNS, "measure", "value"]
    series = with_package_key(timed.select(*columns).unionAll(decided.select(*columns))).drop(*PACKAGE_COLUMNS)
    found = segment_levels(series, [*PACKAGE_KEY, "measure"], "execution_id", "value")
    level = F.when(F.col("measure") == "duration", F.exp("level")).otherwise(F.col("level"))
    return found.join(package_names(runs), PACKAGE_KEY).select(
        *[F.col(f"names.{c}").alias(c) for c in PACKAGE_COLUMNS], "measure", "segment", F.col("first").alias("first_exec_id"),
        F.col("last").alias("last_exec_id"), F.col("runs").cast("long").alias("runs"), level.alias("level"),
    )
