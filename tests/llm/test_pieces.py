import os
import random
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece

from loadwright.llm import pieces

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR names no folder with the model")
ODD = ["", " ", "   ", "  a  b ", "a\n\n b", "\x00a", "<s> hi </s>", "x▁y", "▁▁▁x", "ﬁ ①② 中文字 🙂🙂", "aaaaaaaaaaaaaaaaaaaa", "a" * 300, " " * 50 + "z" + " " * 33, "\t\t if x:\r\n", "<0x0A>", "é é"]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def model():
    with open(MODEL, "rb") as file:
        return pieces.load_model(file.read())


def test_ids_and_text_equal_the_library(library, model, sf001):
    rng = random.Random(1)
    alphabet = "aabeinorst  ..,\n01(){}=_-ABÉß中\u3000ー한ü🙂"
    mixed = ["".join(rng.choices(alphabet, k=rng.randint(1, 60))) for _ in range(4000)]
    texts = pq.read_table(f"{sf001}/documents.parquet", columns=["text"])["text"].to_pylist()
    for text in [*ODD, *mixed, *texts]:
        ids = library.encode(text)
        assert list(model.encode(text)) == ids, text
        assert model.decode(ids) == library.decode(ids), text


def test_many_texts_at_once_equal_one_by_one(library, model, sf001):
    rng = random.Random(5)
    texts = ["".join(rng.choices("ab  ▁\n.é中🙂\x00\x1f", k=rng.randint(0, 30))) for _ in range(3000)]
    texts += pq.read_table(f"{sf001}/documents.parquet", columns=["text"])["text"].to_pylist()[:200]
    want = [library.encode(text or "") for text in texts]
    assert model.encode_all(pa.array(texts)).to_pylist() == want
    assert model.encode_all(pa.array(["x", None, *texts[:50], "a\uffff b"]).slice(1)).to_pylist() == [[], *want[:50], library.encode("a\uffff b")]
    assert model.encode_all(pa.array([], pa.string())).to_pylist() == []


def test_a_million_spaces_take_no_time(library, model):
    for text in (" " * 10**6, "a" + " " * 10**6 + "word  b", "\n" + " " * 65, " " * 63, " " * 64 + "\n"):
        start = time.perf_counter()
        assert model.encode_all(pa.array([text])).to_pylist() == [library.encode(text)]
        assert time.perf_counter() - start < 2


def test_pairs_fit_if_merging_both_leaves_them(model):
    rng, ids = random.Random(3), list(model.ids.values())
    for _ in range(20_000):
        a, b = rng.choice(ids), rng.choice(ids[:2000])
        assert model.compatible(a, b) == (model.merged(model.pieces[a] + model.pieces[b]) == [model.pieces[a], model.pieces[b]])


def test_any_ids_decode_like_the_library(library, model):
    rng = random.Random(2)
    for _ in range(3000):
        ids = [rng.choice([0, 1, 2, rng.randrange(3, 259), rng.randrange(3, 259), rng.randrange(32000)]) for _ in range(rng.randint(1, 9))]
        assert model.decode(ids) == library.decode(ids), ids


def test_columns(spark, library):
    df = spark.createDataFrame([(t,) for t in [None, *ODD]], "text string")
    ids = df.withColumn("ids", pieces.piece_ids(spark, "text", MODEL))
    rows = ids.withColumn("back", pieces.piece_text(spark, "ids", MODEL)).collect()
    assert [r.ids for r in rows] == [library.encode(r.text or "") for r in rows]
    assert [r.back for r in rows] == [library.decode(library.encode(r.text or "")) for r in rows]
