"""Find which columns refer to which keys, so that parent tables can be loaded before their children.

Every different value of every column is gathered once, with all the columns it
occurs in. Few such sets of columns exist, however many values there are. A
column refers to another if every set with the one holds the other too.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadwright.functions import named

WHOLE = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _values(table: str, df: DataFrame) -> DataFrame | None:
    """``column`` and ``value`` of every whole number and string of a table; numbers of any width are alike."""

    def cell(field: T.StructField) -> Column:
        whole = isinstance(field.dataType, WHOLE)
        value = F.struct(F.lit(whole).alias("whole"), named(field.name).cast("string").alias("text"))
        return F.struct(F.struct(F.lit(table).alias("table"), F.lit(field.name).alias("name")).alias("column"), value.alias("value"))

    cells = [cell(f) for f in df.schema.fields if isinstance(f.dataType, (*WHOLE, T.StringType))]
    return df.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*") if cells else None


def discover_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Columns all of whose values occur in a column that has no NULL and no value twice.

    NULLs of the referring column are ignored, but it must have a value. Whole
    numbers compare by value and strings exactly; the two are never equal.
    ``coverage`` is the share of the parent's rows that are referred to: a low
    one marks references that hold by chance.
    """
    cells = [found for name, df in tables.items() if (found := _values(name, df)) is not None]
    counted = reduce(DataFrame.unionAll, cells).groupBy("value", "column").agg(F.count(F.lit(1)).alias("rows"))
    together = counted.groupBy("value").agg(F.collect_list(F.struct("column", "rows")).alias("found"))  # as long as there are columns
    sets = together.select(
        F.col("value.text").isNull().alias("missing"), F.explode("found").alias("one"), F.array_sort(F.transform("found", lambda f: f["column"])).alias("columns"),
    )
    # One row for each column and each set of columns that some value occurs in.
    sets = sets.groupBy("one.column", "missing", "columns").agg(F.count(F.lit(1)).alias("values"), F.sum("one.rows").alias("rows"), F.max("one.rows").alias("most"))
    present = ~F.col("missing")
    columns = sets.groupBy("column").agg(
        F.sum(F.when(present, F.col("rows"))).alias("rows"), F.sum(F.when(present, F.col("values"))).alias("values"),
        F.max(F.when(present, F.col("most"))).alias("most"), F.max("missing").alias("nullable"), F.collect_set(F.when(present, F.col("columns"))).alias("sets"),
    )
    shared = F.aggregate("sets", F.get("sets", F.lit(0)), F.array_intersect)
    children = columns.where(F.col("rows") > 0).select("column", "rows", "values", F.explode(shared).alias("parent")).where(F.col("parent") != F.col("column"))
    parents = columns.where((F.col("most") == 1) & ~F.col("nullable")).select(F.col("column").alias("parent"), F.col("rows").alias("parent_rows"))
    return children.join(parents, "parent").select(
        F.col("column.table").alias("child_table"), F.col("column.name").alias("child_column"), F.col("parent.table").alias("parent_table"),
        F.col("parent.name").alias("parent_column"), F.col("rows").alias("child_rows"), F.col("values").alias("child_values"),
        (F.col("values") / F.col("parent_rows")).alias("coverage"),
    )
