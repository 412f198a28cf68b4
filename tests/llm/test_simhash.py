import random

import numpy as np
import xxhash

from loadwright.llm import graph, simhash


def smallest_linked(prints, ids, linked):
    """Component minimum of every row by plain search over all pairs."""
    label = list(range(len(ids)))
    for i in range(len(ids)):
        for j in range(i):
            if linked(prints[i], prints[j]) and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    least = {}
    for x, i in zip(label, ids):
        least[x] = min(least.get(x, i), i)
    return [least[x] for x in label]


def test_simhash_follows_its_definition():
    text = "The\tquick brown\u00a0fox JUMPS over É the lazy dog and The quick"
    words = "".join(c.lower() if c.isascii() else c for c in text).replace("\t", " ").split(" ")
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.simhash(text) == want
    assert simhash.simhash("Two words") == xxhash.xxh64_intdigest(b"two words", 42)
    assert simhash.simhash(None) == simhash.simhash(" \n") == 0


def near_family(rng, count):
    """Made-up fingerprints: random ones, each with relatives a few flipped bits away, and a chain."""
    found = []
    while len(found) < count:
        base = rng.getrandbits(64)
        for _ in range(rng.choice([1, 1, 2, 5])):
            found.append(base)
            for b in rng.sample(range(64), rng.randint(0, 6)):
                base ^= 1 << b
    return found


def test_bit_planes_find_the_same_groups_as_all_pairs():
    rng = random.Random(3)
    prints = near_family(rng, 700)
    bucket = np.sort(np.array([rng.randrange(5) for _ in prints]))
    for radius in (0, 1, 3, 4, 7):
        label = simhash.bucket_components(bucket, np.array(prints, np.uint64), radius)
        for b in range(5):
            rows = np.flatnonzero(bucket == b)
            want = smallest_linked([prints[i] for i in rows], rows.tolist(), lambda x, y: (x ^ y).bit_count() <= radius)
            assert label[rows].tolist() == want


def test_near_duplicates_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 16)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " ", "one", "One"]
    for _ in range(40):
        base = rng.choices(words, k=rng.randint(3, 400))
        for _ in range(rng.choice([1, 3, 8])):
            texts.append(" ".join(base))
            base = list(base)
            base[rng.randrange(len(base))] = rng.choice(words)
    ids = rng.sample(range(10_000), len(texts))
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in zip(ids, texts)], "doc_id long, text string, print string, node int")
    got = {r.doc_id: (r.fingerprint & (2**64 - 1), r.component_id) for r in simhash.near_duplicates(df).collect()}
    prints = [simhash.simhash(t) for t in texts]
    want = smallest_linked(prints, ids, lambda x, y: (x ^ y).bit_count() <= 4)
    assert got == {i: (p, c) for i, p, c in zip(ids, prints, want)}
    assert simhash.near_duplicates(df.limit(0)).count() == 0


def test_one_row_of_each_group_stays_even_if_ids_repeat(spark):
    long = " ".join(f"w{i}" for i in range(300))
    rows = [
        (5, long), (9, long + " more"), (9, "a text of its own under a shared id"), (7, "twice the same row here"), (7, "twice the same row here"),
        (None, long), (None, "a text without any id at all"), (3, None), (4, ""), (8, "unique words stay in the corpus"),
    ]
    df = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, id int, print int")
    found = sorted(((r.doc_id, r.text) for r in simhash.one_of_each(df).collect()), key=str)
    assert found == sorted([rows[0], rows[2], rows[3], rows[6], rows[7], rows[9]], key=str)
    assert simhash.one_of_each(df.limit(0)).collect() == []


def test_components_of_chains_stars_and_odd_edges(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, 100 + i) for i in range(1, 80)] + [(7, 7), (None, 3), (300, 200), (200, 300)]
    got = {r.node: r.component for r in graph.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 180)} | {200: 200, 300: 200}
