import os
import random

import pyarrow as pa
from pyspark.sql import functions as F

from loadwright.llm import inverted, jobs, toxicity


def test_block_max_search_equals_scoring_everything():
    rng = random.Random(12)
    for _ in range(60):
        size = rng.randint(1, 70)
        postings = {f"t{t}": {e: rng.random() for e in rng.sample(range(size), rng.randint(1, size))} for t in range(12)}
        index = inverted.BlockMaxIndex(size, postings)
        query = {f"t{t}": rng.random() for t in rng.sample(range(14), 6)}
        scores = {e: sum(w * postings.get(t, {}).get(e, 0) for t, w in query.items()) for e in range(size)}
        want = sorted(((s, e) for e, s in scores.items() if s > 0), key=lambda x: (-x[0], x[1]))[:5]
        assert [e for _, e in index.best(query, 5)] == [e for _, e in want]
        terms = [(index.terms[t], w) for t, w in query.items() if t in index.terms]
        found = {e for b in range(index.blocks) for e in index.score_block(terms, b, 0.9)}
        assert found == {e for e, s in scores.items() if s >= 0.9}


def test_held_out_documents_are_told_apart(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = jobs.toxicity_scores(spark, tables).where("held_out").join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").collect()
    toxic, clean = ([r.score for r in scores if r.toxic == y] for y in (1, 0))
    assert sum((a > b) + (a == b) / 2 for a in toxic for b in clean) >= 0.95 * len(toxic) * len(clean)
    assert sum(r.predicted == r.toxic for r in scores) >= 0.97 * len(scores)


def test_odd_rows_and_no_labels_have_a_score(spark):
    docs = spark.createDataFrame([(1, None, 9), (2, "", 9), (3, "fine words", 9), (None, "x", 9)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(3, None), (None, 1)], "doc_id long, toxic int")
    score = toxicity.toxicity_scorer(docs, labels)
    assert [r.s.score for r in docs.select(score("text").alias("s")).collect()] == [0.05] * 4
    assert docs.limit(0).select(score("text")).count() == 0


def test_evidence_names_the_shared_terms(spark):
    rows = [(i, f"plain talk number{i} " + ("you vile goblin" if i % 3 == 0 else "dear friend")) for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    score = toxicity.toxicity_scorer(docs, docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic")), least_deviation=3.0)
    new = spark.createDataFrame([("A GOBLIN, vile!",), ("dear talk",)], "text string").select(score("text").alias("s")).collect()
    assert new[0].s.score > 0.9 and {"vile", "goblin"} <= set(new[0].s.evidence) and new[1].s.score < 0.1


def test_few_scores_are_remembered():
    terms = [f"term{i}" for i in range(100)]
    examples = toxicity.Examples([(terms, 1, 2, 7)], dict.fromkeys(terms, 1.0), 5)
    scores = {examples.score(f"{a} {b}")[0] for a in terms for b in terms}
    assert len(examples.known) <= 4_000 and all(0 < s < 1 for s in scores)


def test_terms_of_many_texts_keep_their_order():
    texts = [None, "", *[f"word{i} b a" for i in range(250)]]
    assert toxicity.terms_of_texts(pa.array(texts, pa.string())).to_pylist() == [sorted(toxicity.text_terms(t)) for t in texts]
