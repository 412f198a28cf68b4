"""Embedding vectors as whole numbers, for sums and distances that are exact on every machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Components become ``floor(SCALE * x)``.
SCALE = 256
#: A vector with a component of this size or more is left out like one that isn't finite: its sums could overflow.
TOO_LARGE = 2.0**15


def whole_vectors(df: DataFrame, vector: str, columns: list[str]) -> DataFrame:
    """``columns`` and ``v``, the vector in whole numbers, without rows whose vector is NULL, empty or holds NULL or a non-finite number."""
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x) < TOO_LARGE, F.lit(False)))  # NaN is larger than any number
    kept = df.where(F.coalesce(usable, F.lit(False)) & (F.size(vector) > 0))
    return kept.select(*columns, F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("int")).alias("v"))


def matrix(lists: pa.ListArray) -> np.ndarray:
    """Lists of equal length as the rows of an array."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)
