"""What changed between captures of a database's columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadwright.functions import name_key
from loadwright.operators.catalog import declared_type

DATABASE = ["server_name", "database_name"]
TABLE = [*DATABASE, "schema_name", "table_name"]


def schema_drift(captures: DataFrame) -> DataFrame:
    """Tables and columns added, dropped or changed since each database's previous capture.

    A database is compared with its own latest earlier capture, so one that was
    offline in between hasn't lost its tables, and its first capture reports
    nothing. Column names compare ignoring case and trailing spaces; of columns
    that coincide, the one with the lowest ordinal counts. A whole table is one
    row, without column and types.

    Every captured row takes part twice, as the later and as the earlier side,
    and both sides of a table meet in one shuffle.
    """
    names = {c: f"_{c}" for c in (*DATABASE, "capture_time")}
    times = captures.select(*[F.col(c).alias(n) for c, n in names.items()]).distinct()
    order = Window.partitionBy("_server_name", "_database_name").orderBy("_capture_time")
    times = times.select(
        "*", F.when(F.lag("_capture_time").over(order).isNotNull(), F.col("_capture_time")).alias("own_time"), F.lead("_capture_time").over(order).alias("next_time"),
    )
    sides = F.array(*[F.struct(F.col(c).alias("captured_at"), F.lit(c == "own_time").alias("later")) for c in ("own_time", "next_time")])
    column = F.struct("column_ordinal", "column_name", "type_name", "max_length", "precision", "scale", "is_nullable").alias("column")
    same_capture = [F.col(c).eqNullSafe(F.col(n)) for c, n in names.items()]
    rows = captures.join(times, same_capture).select(*TABLE, name_key("column_name").alias("key"), column, F.explode(sides).alias("side"))
    rows = rows.select(*TABLE, "key", "column", "side.*").where(F.col("captured_at").isNotNull())
    columns = rows.groupBy(*TABLE, "captured_at", "key").agg(
        F.min(F.when(F.col("later"), F.col("column"))).alias("new"), F.min(F.when(~F.col("later"), F.col("column"))).alias("old"),
    )
    in_table = Window.partitionBy(*TABLE, "captured_at")
    whole = F.when(F.col("in_old") == 0, "table added").when(F.col("in_new") == 0, "table dropped")
    columns = columns.withColumns({"in_old": F.count("old").over(in_table), "in_new": F.count("new").over(in_table), "place": F.row_number().over(in_table.orderBy("key"))})
    columns = columns.withColumn("whole", whole).where(F.col("whole").isNull() | (F.col("place") == 1))

    def differs(name: str) -> Column:
        return ~F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}"))

    changed = ~F.lower("old.type_name").eqNullSafe(F.lower("new.type_name"))
    for name in ("max_length", "precision", "scale", "is_nullable"):
        changed = changed | differs(name)
    change = F.when(F.col("old").isNull(), "column added").when(F.col("new").isNull(), "column dropped").when(changed, "column changed")

    def declared(side: str) -> Column:
        text = declared_type(*[F.col(f"{side}.{c}") for c in ("type_name", "max_length", "precision", "scale")])
        return F.concat(text, F.when(F.col(f"{side}.is_nullable"), " NULL").otherwise(" NOT NULL"))

    one_column = F.col("whole").isNull()
    return columns.select(
        *TABLE, F.when(one_column, F.coalesce("new.column_name", "old.column_name")).alias("column_name"), "captured_at", F.coalesce("whole", change).alias("change"),
        *[F.when(one_column & F.col(side).isNotNull(), declared(side)).alias(f"{side}_type") for side in ("old", "new")],
    ).where(F.col("change").isNotNull())
