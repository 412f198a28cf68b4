"""Toxicity by the nearest labelled examples.

Terms that foretell the label are learned from labelled texts. Texts are
compared by the exact TF-IDF cosine over these terms, searched in an inverted
index with block maxima, and the nearest examples vote with their likeness as
weight. The score is an estimated probability, and the terms shared with the
nearest example are its evidence.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from math import log, sqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.llm.inverted import BlockMaxIndex
from loadwright.llm.words import TokenTable, word, words
from loadwright.session import cut_lineage

STEM = 5
REPEATS = (2, 3, 5)
#: Scores a task remembers, by the terms of the text: each takes a few kilobytes.
KNOWN_SCORES = 4_000
#: Texts whose terms are held as Python strings at a time.
HELD_TEXTS = 100


def text_terms(text: str | None, kept: TokenTable | None = None) -> set[str]:
    """Words, word stems (``stem*``), and marks for stems that recur (``stem*2``: twice or more).

    ``kept`` limits them to some words and stems: it gives both for a token, or nothing.
    """
    pairs = [p for token in (text or "").split() if (p := kept[token])] if kept is not None else [(w, w[:STEM]) for w in words(text)]
    found = {w for w, _ in pairs}
    for stem, n in Counter(stem for _, stem in pairs).items():
        found.add(f"{stem}*")
        found.update(f"{stem}*{k}" for k in REPEATS if n >= k)
    return found


def terms_of_texts(texts: pa.Array) -> pa.Array:
    """The terms of each text in order."""
    kind = pa.list_(pa.string())
    runs = [texts[i:i + HELD_TEXTS] for i in range(0, len(texts), HELD_TEXTS)]
    return pa.concat_arrays([pa.array([], kind), *[pa.array([sorted(text_terms(t.as_py())) for t in run], kind) for run in runs]])


class Examples:
    """Labelled examples with equal terms merged: ``(terms, toxic, all, an id)``; ``rarity`` holds the terms' weights."""

    def __init__(self, rows: list[tuple[list[str], int, int, object]], rarity: dict[str, float], neighbours: int):
        self.rarity, self.neighbours = rarity, neighbours
        plain = [(toxic, total) for terms, toxic, total, _ in rows if not terms]
        self.base = (sum(t for t, _ in plain) + 0.5) / (sum(n for _, n in plain) + 10)
        self.rows = [r for r in rows if r[0]]
        postings: dict[str, dict[int, float]] = {}
        for entry, (terms, _, _, _) in enumerate(self.rows):
            for term, weight in self.vector(terms).items():
                postings.setdefault(term, {})[entry] = weight
        self.index = BlockMaxIndex(len(self.rows), postings)
        self.stems = {t.split("*")[0] for t in rarity if "*" in t}
        self.kept = TokenTable(self.keep)
        self.known: dict[frozenset, tuple[float, list[str], object]] = {}

    def keep(self, token: str) -> tuple[str, str] | None:
        """A token's word and stem, if one of them tells anything."""
        found = word(token)
        return (found, found[:STEM]) if found in self.rarity or found[:STEM] in self.stems else None

    def vector(self, terms) -> dict[str, float]:
        size = sqrt(sum(self.rarity[t] ** 2 for t in terms))
        return {t: self.rarity[t] / size for t in terms}

    def score(self, text: str | None) -> tuple[float, list[str], object]:
        """Probability of the label, the terms shared with the nearest example, and that example's id."""
        terms = frozenset(text_terms(text, self.kept) & self.rarity.keys())
        if not terms:
            return self.base, [], None
        if terms not in self.known:
            if len(self.known) >= KNOWN_SCORES:
                self.known.clear()
            near = self.index.best(self.vector(sorted(terms)), self.neighbours)
            votes = [(likeness ** 4, *self.rows[entry][1:3]) for likeness, entry in near]
            toxic = sum(w * t for w, t, _ in votes) + self.base * 0.5
            total = sum(w * n for w, _, n in votes) + 0.5
            first = self.rows[near[0][1]] if near else ([], 0, 0, None)
            self.known[terms] = toxic / total, sorted(terms & set(first[0])), first[3]
        return self.known[terms]


def learn_examples(
    docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, most_examples: int, least_deviation: float, neighbours: int
) -> Examples:
    """Pick the examples and learn their terms; ``most_examples`` bounds what the driver collects and broadcasts."""
    chosen = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("id"), "id", "toxic").limit(most_examples)
    terms = F.arrow_udf(terms_of_texts, "array<string>")
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).join(F.broadcast(chosen), "id")
    unique = texts.groupBy(F.sha2("text", 256).alias("copy")).agg(F.min("id").alias("id"), F.max("toxic").alias("toxic"), F.first("text").alias("text"))
    rows = cut_lineage(unique.select("id", "toxic", terms("text").alias("terms")))
    total, toxic = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    counts = rows.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("t"))
    expected = F.col("n") * F.lit(toxic / max(1, total))
    told = counts.where((F.col("t") >= 3) & (F.col("t") - expected >= least_deviation * F.sqrt(expected)))
    told = cut_lineage(told.select("term", (1 + F.log(F.lit(total) / F.col("n"))).alias("weight")))
    pairs = rows.select("id", "toxic", F.explode_outer("terms").alias("term")).join(told, "term", "left")
    reduced = pairs.groupBy("id", "toxic").agg(F.array_sort(F.collect_set(F.when(F.col("weight").isNotNull(), F.col("term")))).alias("terms"))
    merged = reduced.groupBy("terms").agg(F.sum("toxic").alias("t"), F.count(F.lit(1)).alias("n"), F.min("id").alias("id")).orderBy("terms").collect()
    return Examples([(r.terms, r.t, r.n, r.id) for r in merged], {r.term: r.weight for r in told.collect()}, neighbours)


def toxicity_scorer(
    labelled_docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    most_examples: int = 10_000, least_deviation: float = 5.0, neighbours: int = 15,
) -> Callable[[Column | str], Column]:
    """Learn from ``labels`` and the texts they belong to; gives a function from a text column to ``(score, evidence, nearest)``.

    At most ``most_examples`` labelled rows are used, picked by a hash of the
    id; exact copies count once. A term is kept if it occurs in toxic examples
    ``least_deviation`` standard deviations more often than by chance. Texts
    without such terms, NULL and empty ones included, get the share of toxic
    examples among examples without them. Without usable labels every score
    is 0.05.
    """
    examples = learn_examples(labelled_docs, labels, id_col, text_col, label_col, most_examples, least_deviation, neighbours)
    learned = labelled_docs.sparkSession.sparkContext.broadcast(examples)

    def score(texts: pa.Array) -> pa.Array:
        rows = [learned.value.score(t.as_py()) for t in texts]
        scores, evidence, nearest = zip(*rows) if rows else ((), (), ())
        columns = [pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(pa.string())), pa.array([None if i is None else str(i) for i in nearest], pa.string())]
        return pa.StructArray.from_arrays(columns, ["score", "evidence", "nearest"])

    return F.arrow_udf(score, "struct<score:double,evidence:array<string>,nearest:string>")
