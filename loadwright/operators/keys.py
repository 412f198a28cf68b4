"""Find the column sets that could be a table's primary key, for many tables at once.

Two rows that agree in some columns prove that no subset of those columns is a
key. So a few rows of each table rule out most column sets beforehand, and only
sets that no known pair of rows rules out are checked against all rows. A set
that fails the check brings a new pair of rows, which rules out many others.
When none fails any more, the sets left are exactly the minimal keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadwright.session import fresh_folder

TABLE = ["server_name", "database_id", "object_id"]
TABLE_SCHEMA = "server_name string, database_id int, object_id bigint"
#: Rows of each table whose pairs are compared beforehand.
FIRST_ROWS = 200


def minimal_sets(agree: np.ndarray, largest: int) -> list[list[int]]:
    """Column sets of up to ``largest`` columns in which no pair agrees, without supersets of others.

    ``agree[pair, column]`` says whether a pair of rows has equal values there.
    """
    agree = np.unique(agree, axis=0).astype(np.float32)
    found = [[int(c)] for c in np.flatnonzero(agree.sum(0) == 0)]
    left = [int(c) for c in np.flatnonzero(agree.sum(0))]

    def extend(chosen: list[int], pairs: np.ndarray, later: list[int]) -> None:
        for place, column in enumerate(later):
            both = pairs[pairs[:, column] > 0]
            rest = later[place + 1 :]
            if len(both) and len(chosen) + 1 < largest and rest:
                done = both[:, rest].sum(0) == 0
                found.extend([*chosen, column, c] for c, full in zip(rest, done) if full)
                if len(chosen) + 2 < largest:
                    extend([*chosen, column], both, [c for c, full in zip(rest, done) if not full])

    extend([], agree, left)
    by_size = sorted(found, key=len)
    kept: dict[frozenset, None] = {}
    for columns in by_size:
        parts = (frozenset(columns) - {c} for c in columns)
        if not any(_covers(kept, part) for part in parts):
            kept[frozenset(columns)] = None
    return [sorted(columns) for columns in kept]


def _covers(kept: dict[frozenset, None], columns: frozenset) -> bool:
    return columns in kept or any(_covers(kept, columns - {c}) for c in columns if len(columns) > 1)


def value_groups(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """For each group of rows with equal values in the columns ``key`` of a ``set``: how many, and the least and greatest row hash.

    Values meet by 128 bits of hashes, so that a task holds only a few numbers for
    each row and set. They are shuffled as they are: values that many rows share
    are rare, since a table's first rows rule out most sets that have them.
    """
    values = F.transform("key", lambda c: F.get("fields", c))
    hashed = rows.join(sets, TABLE).select("set", F.xxhash64(values).alias("values"), F.xxhash64(F.lit(1), values).alias("more"), F.xxhash64("fields").alias("row"))
    return hashed.repartition("set", "values", "more").groupBy("set", "values", "more").agg(
        F.count(F.lit(1)).alias("rows"), F.min("row").alias("one"), F.max("row").alias("other"),
    )


def discover_keys(extracts: DataFrame, max_columns: int = 3) -> DataFrame:
    """The minimal keys of every table of ``extracts`` (``server_name, database_id, object_id, fields``).

    A key is a set of at most ``max_columns`` columns without NULLs in which no
    two different rows agree; equal rows count once. Columns are places in
    ``fields`` from 1, and missing last fields are NULL. Values compare as text.
    Returns ``key_columns`` such as ``1,4`` and ``column_count``; a table without
    such a key has one row with NULL and 0.
    """
    spark, folder = extracts.sparkSession, fresh_folder(extracts.sparkSession, "keys")
    widths = extracts.groupBy(*TABLE).agg(F.max(F.size("fields")).alias("width"))
    padded = F.concat("fields", F.array_repeat(F.lit(None).cast("string"), F.col("width") - F.size("fields")))
    extracts.join(widths, TABLE).select(*TABLE, padded.alias("fields")).distinct().write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")

    order = Window.partitionBy(*TABLE).orderBy(F.xxhash64("fields"))
    first = rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= FIRST_ROWS).groupBy(*TABLE).agg(F.collect_list("fields").alias("rows"))
    filled = rows.select(*TABLE, F.posexplode("fields").alias("column", "value")).groupBy(*TABLE, "column").agg(F.count_if(F.col("value").isNull()).alias("nulls"))
    usable = filled.groupBy(*TABLE).agg(F.array_sort(F.collect_list(F.when(F.col("nulls") == 0, F.col("column")))).alias("usable"))

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for table in (table for batch in batches for table in batch.itertuples(index=False)):
            columns = [pd.factorize(np.array([row[c] for row in table.rows], object))[0] for c in table.usable]
            values = np.array(columns).T.reshape(len(table.rows), len(table.usable))
            a, b = np.triu_indices(len(values), 1)
            pairs = np.unique(np.packbits(values[a] == values[b], axis=1), axis=0)
            found = [(*table[:3], table.usable, pair.tobytes()) for pair in pairs] or [(*table[:3], table.usable, None)]
            yield pd.DataFrame(found, columns=[*TABLE, "usable", "agree"])

    pairs_schema = f"{TABLE_SCHEMA}, usable array<int>, agree binary"
    known = first.join(usable, TABLE).select(*TABLE, "rows", "usable").mapInPandas(compared, pairs_schema)
    known.write.parquet(f"{folder}/pairs/round=0")

    def propose(pairs: pd.DataFrame) -> pd.DataFrame:
        usable, packed = pairs["usable"].iloc[0], [p for p in pairs["agree"] if p is not None]
        agree = np.array([np.unpackbits(np.frombuffer(p, np.uint8), count=len(usable)) for p in packed]).reshape(len(packed), len(usable))
        table = tuple(pairs[c].iloc[0] for c in TABLE)
        return pd.DataFrame([(*table, [int(usable[c]) for c in columns], list(usable)) for columns in minimal_sets(agree, max_columns)], columns=[*TABLE, "key", "usable"])

    attempt, failed = 0, 1
    while failed:
        attempt += 1
        known = spark.read.schema(pairs_schema).parquet(*[f"{folder}/pairs/round={r}" for r in range(attempt)])
        known.groupBy(*TABLE).applyInPandas(propose, f"{TABLE_SCHEMA}, key array<int>, usable array<int>").write.parquet(f"{folder}/sets/round={attempt}")
        sets = spark.read.parquet(f"{folder}/sets/round={attempt}")
        numbered = sets.select(*TABLE, "key", F.xxhash64(*TABLE, "key").alias("set"))
        groups = value_groups(rows, numbered)
        # The least and the greatest row of those with equal values differ, as rows are distinct.
        clash = groups.where(F.col("rows") > 1).groupBy("set").agg(F.max(F.struct("rows", "one", "other")).alias("clash")).join(numbered, "set")
        clash = clash.select(*TABLE, "key", F.explode(F.array("clash.one", "clash.other")).alias("row"))
        both = rows.withColumn("row", F.xxhash64("fields")).join(clash, [*TABLE, "row"]).groupBy(*TABLE, "key").agg(F.min("fields").alias("a"), F.max("fields").alias("b"))

        def agreement(batches):
            for batch in batches:
                agree = [np.packbits([a[c] == b[c] for c in usable]).tobytes() for a, b, usable in zip(batch["a"], batch["b"], batch["usable"])]
                yield batch[[*TABLE, "usable"]].assign(agree=agree)

        both.join(sets, [*TABLE, "key"]).select(*TABLE, "usable", "a", "b").mapInPandas(agreement, pairs_schema).write.parquet(f"{folder}/pairs/round={attempt}")
        failed = spark.read.schema(pairs_schema).parquet(f"{folder}/pairs/round={attempt}").count()

    keys = sets.select(*TABLE, F.concat_ws(",", F.transform("key", lambda c: (c + 1).cast("string"))).alias("key_columns"), F.size("key").alias("column_count"))
    return widths.select(*TABLE).join(keys, TABLE, "left").withColumn("column_count", F.coalesce("column_count", F.lit(0)))
