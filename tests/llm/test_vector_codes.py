import hashlib
import math
import random
import subprocess
import sys

import numpy as np
import pytest

from loadwright.llm import jobs, vector_codes


def plain_codes(vectors, parts, entries, rounds):
    """Codes and errors by comparing every part with every entry, in Python numbers."""
    whole = {i: [math.floor(256 * x) for x in v] for i, v in vectors.items()}
    size = len(next(iter(whole.values()))) // parts
    cut = {i: [tuple(v[p * size:(p + 1) * size]) for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            found = {}
            for x in cut.values():
                found.setdefault(nearest(x[p], book)[1], []).append(x[p])
            books[p] = [tuple(sum(c) // len(c) for c in zip(*found[i])) if i in found else e for i, e in enumerate(book)]
    best = {i: [nearest(x[p], books[p]) for p in range(parts)] for i, x in cut.items()}
    return {i: (bytes(e for _, e in b), sum(d for d, _ in b)) for i, b in best.items()}, books


@pytest.mark.parametrize("scale,entries,rounds", [(0.3, 20, 2), (0.01, 9, 5), (3, 64, 4), (5000, 12, 2), (0.3, 1, 1)])
def test_codes_equal_a_search_over_all_entries(spark, scale, entries, rounds):
    rng = random.Random(entries)
    centers = [[rng.gauss(0, scale) for _ in range(12)] for _ in range(10)]
    vectors = {i: [float(np.float32(x + rng.gauss(0, scale / 5))) for x in rng.choice(centers)] for i in rng.sample(range(10**9), 400)}
    for i in list(vectors)[:60]:
        vectors[i + 10**9] = vectors[i]  # repeated vectors, with ties
    rows = [(i, v, i % 3) for i, v in vectors.items()]
    odd = [(1, None, 1), (2, [None] * 12, 1), (3, [math.nan] * 12, 1), (4, [math.inf] + [0.0] * 11, 1), (5, [], 2)]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, label int").repartition(3)
    coded, books = vector_codes.compress(df, parts=3, entries=entries, rounds=rounds)
    want, want_books = plain_codes(vectors, 3, entries, rounds)
    assert books.tolist() == [[list(e) for e in book] for book in want_books]
    assert {r.vec_id: (bytes(r.code), r.error) for r in coded.collect()} == want


def test_repeated_ids_missing_ids_and_labels_are_coded(spark):
    rows = [(1, [0.5, 1.0], None), (1, [0.5, 1.0], None), (None, [-2.0, 1.0], 3), (2, [3.0, 0.0], 3), (3, [1.0], 1)]
    coded, _ = vector_codes.compress(spark.createDataFrame(rows, "vec_id int, embedding array<double>, label string"), parts=2, entries=8, rounds=1)
    assert sorted((str(r.vec_id), str(r.label), r.error) for r in coded.collect()) == [("1", "None", 0), ("1", "None", 0), ("2", "3", 0), ("None", "3", 0)]


def test_no_vectors_give_no_codes(spark):
    coded, _ = vector_codes.compress(spark.createDataFrame([(1, None, 2)], "vec_id int, embedding array<double>, label int"))
    assert coded.collect() == []


def test_bounds_are_read_in_a_process_that_wrote_none():
    state = "pa.Array.from_buffers(pa.binary(), 1, [None, pa.py_buffer(bytes([0, 0, 0, 0, 5, 0, 0, 0])), pa.py_buffer(bytes(5))])"
    code = f"import pyarrow as pa; from loadwright.llm import vector_codes as v; print([b[0].near.tolist() for _, b in v.unpack({state}, 1)])"
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True)
    assert done.stdout.strip() == "[[[0]]]", done.stderr


def test_most_parts_are_settled_by_their_bounds():
    rng = np.random.default_rng(5)
    book = rng.integers(-500, 500, (64, 4)).astype(float)
    x = (book[rng.integers(0, 64, 5000)] + rng.integers(-60, 60, (5000, 4)))
    bounds = vector_codes.Bounds.search(x, book, 8)
    moved = book + rng.integers(-9, 9, book.shape)
    bounds.follow(x, moved, np.sqrt(((moved - book) ** 2).sum(1)))
    assert (bounds.near[:, 0] == ((x[:, None] - moved) ** 2).sum(2).argmin(1)).all()
    assert (bounds.looked_at == 1).mean() > 0.7 and (bounds.looked_at <= 8).all()


def test_job_gives_codes_in_hexadecimal_and_errors_by_label(spark, odd):
    rows = {r.vec_id: r for r in spark.read.parquet(f"{odd}/embeddings.parquet").collect() if r.embedding is not None}
    codes, books = plain_codes({i: r.embedding for i, r in rows.items()}, 16, 64, 2)
    numbers = ",".join(str(n) for book in books for entry in book for n in entry)
    found = {r.vec_id: r for r in jobs.vector_codes_and_errors(spark, odd).collect()}
    assert {i: (r.code, r.error) for i, r in found.items()} == {i: (code.hex(), error) for i, (code, error) in codes.items()}
    assert all(r.label_error == sum(codes[i][1] for i in rows if rows[i].label == rows[r.vec_id].label) for r in found.values())
    assert {r.codebooks_sha256 for r in found.values()} == {hashlib.sha256(numbers.encode()).hexdigest()}
