from loadwright.llm import fingerprints as fp


def test_roots_tell_texts_apart_and_likeness_follows_the_shared_part():
    text = "\n".join(f"paragraph {i} speaks of matter {i * i} and closes with {i ** 3}" for i in range(200))
    tree = fp.merkle_tree(text)
    assert tree.root == fp.merkle_tree(text).root
    assert tree.ends[-1] == len(text) and tree.paragraphs[-1][1] == tree.sections[-1][1] == len(tree.leaves)
    half = text[:len(text) // 2] + "x" * (len(text) // 2)
    assert 0.4 < fp.likeness(tree, fp.merkle_tree(half)) < 0.55
    assert fp.likeness(tree, fp.merkle_tree("")) == 0.0
    assert fp.merkle_tree(None).root == fp.merkle_tree("").root
    texts = ["", "a", "a\n", "\na", "a\n\nb", "a\nb", "# a\nb\n# c", "é" * 5000, "\n" * 5]
    assert len({fp.merkle_tree(t).root for t in texts}) == len(texts)


def test_differing_branches_hold_the_edit():
    old = "\n\n".join(f"section {s}\n" + "\n".join(f"line {s}.{i} with words enough to be cut" for i in range(9)) for s in range(9))
    at = old.index("line 4.5")
    new = old[:at] + "CHANGED" + old[at + 7:]
    spans = fp.edited_spans(fp.merkle_tree(old), fp.merkle_tree(new))
    assert len(spans) == 1 and spans[0][0] <= at < spans[0][1] and spans[0][1] - spans[0][0] < 400
    assert fp.edited_spans(fp.merkle_tree(old), fp.merkle_tree(old)) == []


def test_every_text_meets_the_next_one_by_id(spark):
    rows = [(i * 7 % 1009, None if i % 50 == 0 else f"text {i}", "clash") for i in range(1, 1009)] + [(None, "first", "x"), (5, "again", "x")]
    got = {(r.doc_id, r.text): r.next_text for r in fp.with_next_text(spark.createDataFrame(rows, "doc_id long, text string, next_text string")).collect()}
    order = sorted((i is not None, i or 0, t or "") for i, t, _ in rows)
    want = {(i if known else None, t): order[(k + 1) % len(order)][2] for k, (known, i, t) in enumerate(order)}
    assert got == want
    assert fp.with_next_text(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert fp.with_next_text(spark.createDataFrame([(3, "only")], "doc_id int, text string")).first().next_text == "only"


def test_fingerprint_column(spark):
    df = spark.createDataFrame([("a b",), (None,)], "text string").select(fp.fingerprint("text").alias("f"))
    assert [r.f for r in df.collect()] == [fp.merkle_tree("a b").root, fp.merkle_tree("").root]
