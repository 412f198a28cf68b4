import random
from collections import defaultdict

import numpy as np

from loadwright.llm import anchors, passages


def repeated_bytes(texts):
    """Covered bytes of each text by looking at every 200-byte string."""
    places = defaultdict(list)
    for t, data in enumerate(texts):
        for i in range(len(data) - 199):
            places[data[i:i + 200]].append((t, i))
    covered = [np.zeros(len(d), bool) for d in texts]
    for found in places.values():
        if len(found) > 1:
            for t, i in found:
                covered[t][i:i + 200] = True
    return covered


def sample_texts(rng):
    """Made-up texts: shared passages with edits, periodic stretches, copies and short ones."""
    words = [f"{rng.choice('bdfgk')}{rng.choice('aeiouéß')}{i}" for i in range(150)]
    pool = [" ".join(rng.choices(words, k=rng.choice([30, 45, 90, 200]))) for _ in range(12)]
    texts = [None, "", "short", "x" * 199, "x" * 900, "ab" * 300, "x" * 200, pool[3], pool[3]]
    for _ in range(60):
        parts = []
        for _ in range(rng.randint(1, 4)):
            part = rng.choice(pool)
            a = rng.randrange(max(1, len(part) - 150))
            part = part[a:a + rng.randint(150, 900)]
            if rng.random() < 0.5:
                at = rng.randrange(len(part))
                part = part[:at] + rng.choice("?!ü") + part[at + 1:]
            parts += [part, " ".join(rng.choices(words, k=rng.randint(0, 40)))]
        texts.append("\n".join(parts))
    return texts


def test_runs_cover_every_window_with_the_leftmost_least_gram(monkeypatch):
    rng = random.Random(8)
    data = "\n".join(t or "" for t in sample_texts(rng)).encode()
    whole = anchors.window_runs(data)
    monkeypatch.setattr(anchors, "CHUNK", 1000)
    for a, b in zip(whole, anchors.window_runs(data)):
        assert a.tolist() == b.tolist()
    starts, lengths, places, _ = whole
    assert starts[0] == 0 and (starts[1:] == starts[:-1] + lengths[:-1]).all() and starts[-1] + lengths[-1] == len(data) - 199
    assert (lengths <= places + 1).all() and places.max() < anchors.PLACES


def check(spark, texts):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, key string")
    want = repeated_bytes([(t or "").encode() for t in texts])
    rows = passages.remove_repeats(df).collect()
    assert len(rows) == len(texts)
    for r in rows:
        data, covered = (texts[r.doc_id] or "").encode(), want[r.doc_id]
        edges = np.flatnonzero(np.diff(np.concatenate([[0], covered, [0]]))).tolist()
        assert [(s.start, s.end) for s in r.removed] == list(zip(edges[::2], edges[1::2])), r.doc_id
        assert (r.n_bytes, bytes(r.kept)) == (len(data), bytes(b for b, c in zip(data, covered) if not c))


def test_removed_spans_match_all_strings(spark):
    check(spark, sample_texts(random.Random(9)))
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert passages.remove_repeats(empty).count() == 0


def test_hot_anchors_in_parts_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(passages, "HOT_CONTEXTS", 1)
    monkeypatch.setattr(passages, "BATCH_CONTEXTS", 7)
    check(spark, sample_texts(random.Random(10)))


def test_blind_trie_orders_and_groups():
    rng = random.Random(11)
    for _ in range(200):
        texts = ["".join(rng.choices("abc", k=6)).encode() for _ in range(rng.randint(1, 40))]
        trie = passages.BlindTrie(texts[0], 0)
        for i, t in enumerate(texts[1:], 1):
            trie.add(t, i)
        assert [sorted(x) for x in trie.leaves()] == [[i for i, t in enumerate(texts) if t == x] for x in sorted(set(texts))]
