import random
import tracemalloc

import pandas as pd
import pyarrow as pa

from loadwright.llm import lines
from loadwright.llm.words import words


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_edit_distance_equals_the_plain_table():
    rng = random.Random(4)
    for _ in range(1500):
        a, b = ("".join(rng.choices("abc", k=rng.randint(0, 70))) for _ in range(2))
        if rng.random() < 0.5:
            b = a[:10] + b[:3] + a[12:]
        assert lines.edit_distance(a, b) == plain_distance(a, b), (a, b)
        assert (lines.edit_distance(a, b, 12) <= 12) == (plain_distance(a, b) <= 12), (a, b)


def expected(rows, similarity=0.8):
    """Remaining texts by the plain edit similarity of all pairs of lines with two words or more."""
    found = [(i, n, " ".join(words(line))) for i, t in rows for n, line in enumerate((t or "").split("\n")) if len(words(line)) >= 2]
    texts = sorted({text for _, _, text in found})
    group = {text: text for text in texts}
    for x, a in enumerate(texts):
        for b in texts[:x]:
            most = (1 - similarity) * max(len(a), len(b)) + 1e-9
            if group[a] != group[b] and abs(len(a) - len(b)) <= most and plain_distance(a, b) <= most:
                old, new = group[a], group[b]
                group = {text: new if g == old else g for text, g in group.items()}
    first = {}
    for i, n, text in found:
        first[group[text]] = min(first.get(group[text], (i, n)), (i, n))
    gone = {(i, n) for i, n, text in found if first[group[text]] != (i, n)}
    return {i: None if t is None else "\n".join(line for n, line in enumerate(t.split("\n")) if (i, n) not in gone) for i, t in rows}


def test_one_occurrence_of_each_line_stays(spark, monkeypatch):
    monkeypatch.setattr(lines, "BUCKET_ROWS", 8)
    rng = random.Random(6)
    vocabulary = [f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{i}" for i in range(300)]
    pool = [" ".join(rng.choices(vocabulary, k=rng.choice([2, 5, 30, 45]))) for _ in range(40)]
    near = [" ".join(x + "s" if i == len(p) % 20 else x for i, x in enumerate(p.split())) for p in pool]
    rows = [(i, "\n".join(rng.choices([*pool, *near, "}", "", "End", *(p.upper() + "!" for p in pool)], k=rng.randint(1, 9)))) for i in range(50)]
    rows += [(90, None), (91, ""), (92, "\n\n"), (93, "Same line here\nsame  line, here.\nother one")]
    df = spark.createDataFrame([(i, t, 5, "x", 1, 2, 3, 4) for i, t in rows], "doc_id long, text string, removed_lines int, key string, _id int, gone int, id int, row int")
    out = lines.drop_duplicate_lines(df)
    assert out.columns == ["doc_id", "text", "key", "_id", "gone", "id", "row", "removed_lines"]
    got = {r.doc_id: r.text for r in out.collect()}
    assert got == expected(rows)
    assert sum(a != b for a, b in zip(pool, near)) and any(got[i] != t for i, t in rows)
    assert lines.drop_duplicate_lines(df.limit(0)).count() == 0


def test_lines_with_a_few_changed_words_meet(spark):
    """Made-up lines, each with a copy in which one word of ten is replaced."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(2, 9))) for _ in range(2000)]
    pairs = []
    while len(pairs) < 300:
        own = rng.choices(vocabulary, k=rng.choice([10, 20, 30, 50]))
        other = list(own)
        for at in rng.sample(range(len(own)), len(own) // 10):
            other[at] = rng.choice(vocabulary)
        a, b = " ".join(own), " ".join(other)
        if a != b and plain_distance(a, b) <= 0.2 * max(len(a), len(b)):
            pairs.append((a, b))
    df = spark.createDataFrame([(i, t) for i, t in enumerate(t for p in pairs for t in p)], "doc_id long, text string")
    removed = {r.doc_id for r in lines.drop_duplicate_lines(df).where("removed_lines > 0").collect()}
    assert all(i % 2 for i in removed) and len(removed) >= 0.98 * len(pairs)


def test_long_lines_take_few_bands_and_still_meet():
    """Made-up lines; what is stored and shuffled for a line grows with its bands."""
    rng = random.Random(8)
    own = ["".join(rng.choices("abcdefghiklmnoprstu", k=6)) for _ in range(40)]
    rows = [" ".join(own), " ".join([*own[:20], "other", *own[21:]]), " ".join(own[:10]), " ".join(own[:3])]
    _, counts, bands = lines._min_hashes(rows)
    assert counts.tolist() == [12, 12, 36, 24] and len(bands) == 84
    assert set(bands[:12].tolist()) & set(bands[12:24].tolist())


def test_lines_that_share_several_groups_are_compared_once(monkeypatch):
    compared = []
    monkeypatch.setattr(lines, "alike", lambda a, b, similarity: compared.append((a, b)) or a[0] == b[0])
    rows = pd.DataFrame({
        "bucket": [1, 1, 1, 2, 2, 3, 3], "key": [10, 11, 12, 10, 12, 20, 21], "print": [1, 2, 4, 1, 4, 8, 8], "text": ["a b", "a c", "b c", "a b", "b c", "c d", "c e"],
    })
    rows["groups"] = [pd.Series(g).to_numpy() if g else None for g in ([1, 2], [1], [1, 2], [1, 2], [1, 2], None, None)]
    links = pd.concat(lines._verified(0.8)(iter([rows])))
    assert sorted(compared) == [("a b", "a c"), ("a b", "b c"), ("a c", "b c"), ("c d", "c e")]
    assert links.to_numpy().tolist() == [[11, 10], [21, 20]]


def test_lines_with_words_put_in_or_left_out_are_settled_by_their_words(monkeypatch):
    rng = random.Random(4)
    for _ in range(300):
        a = [rng.choice(["on", "the", "stone", "river", "old"]) for _ in range(rng.randint(1, 25))]
        b = [w for w in a if rng.random() < 0.9] + a[:rng.randint(0, 2)]
        a, b = " ".join(a), " ".join(b)
        assert lines.replaced_letters(a, b, 1000) >= plain_distance(a, b), (a, b)
    monkeypatch.delattr(lines, "edit_distance")
    line = "the river ran past the old mill and on to the sea that lay far below the hills"
    assert lines.alike(line, line.replace("old ", "").replace("sea", "wide sea"), 0.8)


def test_texts_are_read_one_by_one():
    """Made-up texts; a worker holds no second copy of a whole batch."""
    texts = pa.array(["x" * 50_000] * 200 + ["One line,\n\nanother  line", None])
    tracemalloc.start()
    prints = lines._prints(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < texts.nbytes / 4 and [r["line"] for r in prints[200].as_py()] == [0, 2]

    kind = pa.list_(pa.struct([("line", pa.int32()), ("key", pa.int64()), ("print", pa.int64())]))
    wanted = pa.array([[], [{"line": 2, "key": 5, "print": 6}, {"line": 9, "key": 7, "print": 8}], [{"line": 0, "key": 1, "print": 2}]], kind)
    picked = lines._picked_lines(texts[199:], wanted).to_pylist()
    assert picked == [[], [{"key": 5, "print": 6, "text": "another line"}, {"key": 7, "print": 8, "text": ""}], [{"key": 1, "print": 2, "text": ""}]]
    assert lines._picked_lines(texts[200:], wanted[1:]).to_pylist() == picked[1:]
