import os
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loadwright.llm import jobs, token_files, word_tokens

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_model = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR names no folder with the tokenizer")


@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 5000), st.integers(0, 10**9)), max_size=300))
def test_boundary_code_gives_back_all_values_and_each_alone(steps):
    ends = np.cumsum(np.array(steps, np.int64))
    code = token_files.EliasFano.encode(ends)
    assert code.values().tolist() == ends.tolist()
    assert [code[i] for i in range(len(ends))] == ends.tolist()
    with pytest.raises(IndexError):
        code[len(ends)]


def test_boundaries_take_few_bits_for_each_document():
    ends = np.cumsum(np.random.default_rng(1).integers(1, 1000, 50_000))
    code = token_files.EliasFano.encode(ends)
    assert 8 * (len(code.low) + len(code.high) + code.places.nbytes) < 12 * len(ends)  # ids up to 500 a document: 8 low bits


@needs_model
def test_word_by_word_ids_equal_the_library(sf001):
    library = Tokenizer.from_file(MODEL)
    with open(MODEL, encoding="utf-8") as file:
        encoder = word_tokens.load_encoder(file.read())
    rng = random.Random(3)
    alphabet = "aabeinorstABÉßΣİ  ..,\n\t'01(){}=_-<|>中　̸́\x85\x1c한ü🙂"
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 60))) for _ in range(4000)]
    texts += ["", " ", "it's, we'll. DON'T!", "end<|endoftext|>, and <|startoftext|>.", "ΟΔΟΣ ΟΔΟΣ,", "é, å.", "x" * 5000]
    texts += pq.read_table(f"{sf001}/documents.parquet", columns=["text"])["text"].to_pylist()[:300]
    for text, found in zip(texts, encoder.encode(pa.array(texts)).to_pylist()):
        assert found == library.encode(text, add_special_tokens=False).ids, text[:80]
    assert encoder.encode(pa.array([None, "a", None, "b c"]).slice(1)).to_pylist() == [encoder.encode(pa.array(["a"]))[0].as_py(), [], encoder.encode(pa.array(["b c"]))[0].as_py()]
    assert encoder.encode(pa.array([], pa.string())).to_pylist() == []


def code_points(texts):
    """A made-up encoding for the tests: one id for each character."""
    return pa.array([[ord(c) for c in text or ""] for text in texts.to_pylist()], pa.list_(pa.uint32()))


def read_back(df):
    return [(r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in df.orderBy("start").collect()]


@pytest.mark.parametrize("block_bytes", [7, 1 << 24])
def test_documents_come_back_in_order_of_their_ids(spark, tmp_path, monkeypatch, block_bytes):
    monkeypatch.setattr(token_files, "BLOCK_BYTES", block_bytes)
    rng = random.Random(2)
    rows = [(i, "".join(rng.choices("ab🙂", k=rng.choice([0, 1, 5, 40]))) or rng.choice([None, ""]), 7) for i in rng.sample(range(10**12), 60)]
    rows += [(rows[0][0], "same id", 0), rows[1], (None, "no id", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids int").repartition(5)
    token_files.write_tokens(docs, f"{tmp_path}/t", lambda: code_points, end_id=2)
    found, start = read_back(token_files.read_tokens(spark, f"{tmp_path}/t")), 0
    for _, at, ids in found:
        assert at == start
        start += len(ids)
    assert [r[0] for r in found] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i or 0))
    assert sorted((str(i), ids) for i, _, ids in found) == sorted((str(i), [*map(ord, t or ""), 2]) for i, t, _ in rows)


def test_no_documents_give_no_rows(spark, tmp_path):
    docs = spark.createDataFrame([], "name string, body string")
    token_files.write_tokens(docs, f"{tmp_path}/t", lambda: code_points, 2, "name", "body")
    assert token_files.read_tokens(spark, f"{tmp_path}/t").collect() == []


@needs_model
def test_job_equals_the_library_document_by_document(spark, sf0001):
    import zlib

    library, start, want = Tokenizer.from_file(MODEL), 0, []
    for row in sorted(pq.read_table(f"{sf0001}/documents.parquet").to_pylist(), key=lambda r: r["doc_id"]):
        ids = np.array([*library.encode(row["text"] or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((row["doc_id"], start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert [tuple(r) for r in jobs.token_files_read_back(spark, sf0001).orderBy("doc_id").collect()] == want
