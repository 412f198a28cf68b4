"""Token ids of a corpus in binary files, with Elias-Fano encoded document boundaries.

Documents lie in ascending order of their ids, cut into blocks. A block is one
row: the ids of all its documents in one array, two or four bytes each, and the
place where every document ends. The ends never decrease, so they are stored
as an Elias-Fano code: their low bits packed side by side, their high bits as
gaps between ones in a bit string. That takes about two bits and the low bits
for each document, and a sparse list of the ones' places finds any end without
reading the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from loadwright.llm.words import runs_of_texts

#: Every how many ones of the high bits a place is noted.
SELECT_STEP = 64
#: A block holds about as many bytes of text, or one longer text.
BLOCK_BYTES = 1 << 23


class EliasFano:
    """A non-decreasing sequence of whole numbers from 0 up: ``sequence[i]`` reads one, ``values`` all."""

    def __init__(self, count: int, low_bits: int, low: bytes, high: bytes, places: bytes):
        self.count, self.low_bits, self.low, self.high = count, low_bits, low, high
        self.places = np.frombuffer(places, "<u4")

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        count = len(values)
        low_bits = max(0, (int(values[-1]) // count).bit_length() - 1) if count else 0
        low = np.packbits((values[:, None] >> np.arange(low_bits) & 1).astype(np.uint8), bitorder="little")
        ones = (values >> low_bits) + np.arange(count)
        high = np.zeros(int(ones[-1]) + 1 if count else 0, np.uint8)
        high[ones] = 1
        return cls(count, low_bits, low.tobytes(), np.packbits(high, bitorder="little").tobytes(), ones[::SELECT_STEP].astype("<u4").tobytes())

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.count:
            raise IndexError(i)
        at, left = int(self.places[i // SELECT_STEP]), i % SELECT_STEP
        bits = int.from_bytes(self.high[at // 8 : at // 8 + 16], "little") >> at % 8
        reach = at // 8 + 16
        while bits.bit_count() <= left:  # the ones are far apart here
            left -= bits.bit_count()
            at, bits, reach = reach * 8, int.from_bytes(self.high[reach : reach + 64], "little"), reach + 64
        for _ in range(left):
            bits &= bits - 1
        one = at + (bits & -bits).bit_length() - 1
        start = i * self.low_bits
        low = int.from_bytes(self.low[start // 8 : (start + self.low_bits + 7) // 8], "little") >> start % 8
        return one - i << self.low_bits | low & (1 << self.low_bits) - 1

    def values(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        low = np.unpackbits(np.frombuffer(self.low, np.uint8), count=self.count * self.low_bits, bitorder="little")
        low = low.reshape(self.count, self.low_bits).astype(np.int64) << np.arange(self.low_bits)
        return (ones - np.arange(self.count) << self.low_bits) + low.sum(1)


def schema(doc_id: pa.DataType) -> pa.Schema:
    """Columns of the files, for document ids of the given type."""
    whole, wide, packed = pa.int32(), pa.int64(), pa.binary()
    return pa.schema([
        ("part", whole), ("before", wide), ("n_ids", wide), ("doc_ids", pa.list_(doc_id)), ("low_bits", whole), ("low", packed),
        ("high", packed), ("places", packed), ("id_bytes", whole), ("ids", packed),
    ])


def write_tokens(docs: DataFrame, path: str, encoder: Callable[[], Callable[[pa.StringArray], pa.ListArray]], end_id: int, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every whole text and write the ids to ``path``, in ascending order of ``id_column``.

    ``encoder()`` is called in each task and gives the function from an array
    of texts to lists of their ids. ``end_id`` closes every document.
    A NULL text counts as empty. Rows without an id come first; rows that share
    one stay separate. Other columns are ignored.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("tie"))
    rows = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, before = encoder(), TaskContext.get().partitionId(), 0
        for batch in batches:
            for start, end in runs_of_texts(batch["text"], BLOCK_BYTES):
                found = encode(batch["text"].slice(start, end - start))
                ids = np.insert(found.values.to_numpy(), found.offsets.to_numpy()[1:], end_id)
                ends = EliasFano.encode(found.offsets.to_numpy()[1:] + np.arange(1, len(found) + 1))
                id_bytes = 2 if ids.max() < 1 << 16 else 4
                yield pa.RecordBatch.from_pylist([{
                    "part": part, "before": before, "n_ids": len(ids), "doc_ids": batch["doc_id"].slice(start, end - start).to_pylist(),
                    "low_bits": ends.low_bits, "low": ends.low, "high": ends.high, "places": ends.places.tobytes(),
                    "id_bytes": id_bytes, "ids": ids.astype(f"<u{id_bytes}").tobytes(),
                }], schema(batch.schema.field("doc_id").type))
                before += len(ids)

    rows.mapInArrow(blocks, from_arrow_schema(schema(to_arrow_type(docs.schema[id_column].dataType)))).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files at ``path``: ``doc_id``, ``start`` (ids of all documents before it), ``ids``.

    ``ids`` are little-endian unsigned 32-bit numbers, the end id included.
    """
    stored = spark.read.parquet(path)
    sizes = stored.groupBy("part").agg(F.sum("n_ids").alias("size"))  # one row for each task that wrote
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset"))
    located = stored.join(F.broadcast(offsets), "part").withColumn("before", F.col("before") + F.col("offset"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch[name][i] for name in batch.schema.names}
                names, code = row.pop("doc_ids").values, {name: value.as_py() for name, value in row.items()}
                ends = EliasFano(len(names), code["low_bits"], code["low"], code["high"], code["places"]).values()
                starts = np.concatenate([[0], ends]).astype(np.int64)
                ids = np.frombuffer(code["ids"], f"<u{code['id_bytes']}").astype("<u4")
                texts = pa.BinaryArray.from_buffers(pa.binary(), len(names), [None, pa.py_buffer((starts * 4).astype(np.int32)), pa.py_buffer(ids)])
                yield pa.record_batch([names, pa.array(code["before"] + starts[:-1]), texts], ["doc_id", "start", "ids"])

    doc_id = stored.schema["doc_ids"].dataType.elementType.simpleString()
    return located.mapInArrow(documents, f"doc_id {doc_id}, start bigint, ids binary")
