"""Benchmark items that leaked into a corpus, found by searching the benchmark with the corpus.

The benchmark is the indexed side: a BM25 inverted index with block maxima.
Every document is cut into overlapping passages, each passage queries the
index, and all items above a threshold are retrieved. A retrieved item counts
as leaked if the passage holds its word shingles and both its question and its
answer.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.llm.inverted import BlockMaxIndex
from loadwright.llm.words import TokenTable, word, words
from loadwright.session import cut_lineage

K1, B = 1.2, 0.75
SHINGLE = 5
#: Items indexed at once, which bounds what is held in memory and broadcast; more items take more passes.
BATCH_ITEMS = 2048
#: Words whose bounds are summed up at once.
CHUNK_WORDS = 32_768


def shingles(found: list[str]) -> set[tuple[str, ...]]:
    return {tuple(found[i:i + SHINGLE]) for i in range(max(1, len(found) - SHINGLE + 1))}


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """Words of an item up to its last sentence, and those of that sentence; halves if it has only one."""
    sentences = [w for w in (words(s) for s in re.split(r"(?<=[.!?])\s+|\n+", text)) if w]
    if len(sentences) > 1:
        return [w for s in sentences[:-1] for w in s], sentences[-1]
    whole = words(text)
    return whole[:(len(whole) + 1) // 2], whole[(len(whole) + 1) // 2:]


class ItemIndex:
    """The items of one batch: ``(id, text, {term: share of the item's own BM25 score})``."""

    def __init__(self, items: list[tuple[int, str, dict[str, float]]]):
        postings: dict[str, dict[int, float]] = {}
        for entry, (_, _, weights) in enumerate(items):
            for term, weight in weights.items():
                postings.setdefault(term, {})[entry] = weight
        self.ids = [i for i, _, _ in items]
        self.parts = [(shingles(words(text)), *map(set, question_and_answer(text))) for _, text, _ in items]
        self.span = max((len(text.split()) for _, text, _ in items), default=1)
        self.index = BlockMaxIndex(len(items), postings)
        self.codes = TokenTable(self.code)

    def code(self, token: str) -> int:
        """Number of the token's word in the index; the last one stands for all other words."""
        return self.index.terms.get(word(token), len(self.index.terms))

    def leaks(self, text: str | None, threshold: float, overlap: float) -> list[tuple[int, float, float]]:
        """``(item id, BM25 share, shingle overlap)`` of every item that some passage of the text holds."""
        found, best = (text or "").split(), {}
        if not found:
            return []
        unknown, length = len(self.index.terms), 2 * self.span
        codes = np.full(-(-len(found) // self.span) * self.span + self.span, unknown, np.int64)
        codes[:len(found)] = list(map(self.codes.__getitem__, found))
        passages = np.lib.stride_tricks.sliding_window_view(codes, length)[::self.span]
        step = max(1, CHUNK_WORDS // length)
        for first in range(0, len(passages), step):
            distinct = np.sort(passages[first:first + step], axis=1)
            distinct[:, 1:][distinct[:, 1:] == distinct[:, :-1]] = unknown
            for at, block in zip(*np.nonzero(self.index.most[distinct].sum(axis=1) >= threshold - 1e-4)):
                start = (first + int(at)) * self.span
                passage = words(" ".join(found[start:start + length]))
                query = [(t, 1.0) for t in distinct[at].tolist() if t != unknown]
                for entry, score in self.index.score_block(query, int(block), threshold).items():
                    grams, question, answer = self.parts[entry]
                    share = len(grams & shingles(passage)) / len(grams)
                    held = set(passage)
                    if share >= overlap and all(len(part & held) >= overlap * len(part) for part in (question, answer)):
                        best[entry] = max(best.get(entry, (0.0, 0.0)), (share, score))
        return [(self.ids[e], score, share) for e, (share, score) in sorted(best.items())]


def _weigh(items: DataFrame) -> DataFrame:
    """``(id, text, weights)``: each item's terms with their share of the item's own BM25 score."""
    split = F.arrow_udf(lambda texts: pa.array([words(t.as_py()) for t in texts], pa.list_(pa.string())), "array<string>")
    items = cut_lineage(items.withColumn("words", split("text")).where(F.size("words") > 0).distinct())
    total, mean = items.agg(F.count(F.lit(1)), F.avg(F.size("words"))).first()
    counts = items.select("id", "text", F.size("words").alias("n"), F.explode("words").alias("term")).groupBy("id", "text", "n", "term").agg(F.count(F.lit(1)).alias("tf"))
    rarity = counts.groupBy("term").agg(F.log(1 + (F.lit(total) - F.count(F.lit(1)) + 0.5) / (F.count(F.lit(1)) + 0.5)).alias("idf"))
    impact = F.col("idf") * F.col("tf") * (K1 + 1) / (F.col("tf") + K1 * (1 - B + B * F.col("n") / F.lit(mean)))
    scored = counts.join(rarity, "term").withColumn("impact", impact)
    listed = scored.groupBy("id", "text").agg(F.collect_list(F.struct("term", "impact")).alias("terms"), F.sum("impact").alias("own"))
    return listed.select("id", "text", F.map_from_entries(F.transform("terms", lambda t: F.struct(t["term"], t["impact"] / F.col("own")))).alias("weights"))


def leak_finders(items: DataFrame, item_id_col: str = "item_id", item_text_col: str = "text", threshold: float = 0.6, overlap: float = 0.8) -> list[Callable[[Column | str], Column]]:
    """Functions from a text column to an array of ``(item_id, bm25_share, overlap)``, one for each batch of items."""
    kept = items.select(F.col(item_id_col).cast("long").alias("id"), F.coalesce(item_text_col, F.lit("")).alias("text")).where(F.col("id").isNotNull())
    weighed = cut_lineage(_weigh(kept))
    batches = max(1, -(-weighed.count() // BATCH_ITEMS))

    def finder(batch: int) -> Callable[[Column | str], Column]:
        rows = weighed.where(F.pmod(F.xxhash64("id", "text"), F.lit(batches)) == batch).orderBy("id", "text").collect()
        index = items.sparkSession.sparkContext.broadcast(ItemIndex([(r.id, r.text, r.weights) for r in rows]))

        def leaks(column: pa.Array) -> pa.Array:
            names = ("item_id", "bm25_share", "overlap")
            kind = pa.list_(pa.struct([("item_id", pa.int64()), ("bm25_share", pa.float64()), ("overlap", pa.float64())]))
            return pa.array([[dict(zip(names, x)) for x in index.value.leaks(t.as_py(), threshold, overlap)] for t in column], kind)

        return F.arrow_udf(leaks, "array<struct<item_id:long,bm25_share:double,overlap:double>>")

    return list(map(finder, range(batches)))


def find_leaks(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
    threshold: float = 0.6, overlap: float = 0.8,
) -> DataFrame:
    """``(id, item_id, bm25_share, overlap)``: one row for each benchmark item that a document holds.

    A passage retrieves the items of which it reaches ``threshold`` of the
    score an item has against itself. At least ``overlap`` of the item's
    five-word shingles, of its question's words and of its answer's words must
    then occur in the passage. Passages are twice as long as the longest item
    and start every item length, so no item falls between two.

    Texts are compared by lower-cased words. NULL and empty documents and
    items without words match nothing; repeated rows give repeated results.
    """
    texts = docs.select(F.col(id_col), F.col(text_col).alias("_text"))
    found = [texts.select(id_col, F.explode(leaks("_text")).alias("_leak")) for leaks in leak_finders(items, item_id_col, item_text_col, threshold, overlap)]
    return reduce(DataFrame.unionByName, found).select(id_col, "_leak.*")


def drop_leaks(docs: DataFrame, items: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item; ``options`` are those of :func:`leak_finders`."""
    for leaks in leak_finders(items, **options):
        docs = docs.where(F.size(leaks(text_col)) == 0)
    return docs
