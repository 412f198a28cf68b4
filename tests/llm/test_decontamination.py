from loadwright.llm import decontamination

# Made-up benchmark items and documents.
ITEMS = [(1, "What colour is the moon over Lake Tarn in winter? It is pale green and cold."), (2, "Name the oldest baker of Hollow Street. Old Marta Quill."), (3, None), (4, " "), (5, "Single sentence item about seven wandering copper kettles")]


def test_documents_with_a_whole_item_are_found(spark, monkeypatch):
    filler = " ".join(f"filler{i} the is of" for i in range(200))
    docs = [
        (1, f"{filler} {ITEMS[0][1].upper()} {filler}"), (2, f"{filler} {ITEMS[0][1][:50]} {filler} {ITEMS[0][1][50:]}"),
        (3, ITEMS[1][1] + " " + ITEMS[4][1]), (4, None), (5, ""), (6, filler), (7, "Old Marta Quill. " + filler), (8, f"{filler} {ITEMS[4][1].replace(' ', chr(10))}"),
    ]
    df = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, item_id int")  # a name that clashes
    items = spark.createDataFrame([*ITEMS, ITEMS[0]], "item_id int, text string")
    want = {(1, 1), (3, 2), (3, 5), (8, 5)}
    assert sorted((r[0], r[1]) for r in decontamination.find_leaks(df, items).collect()) == sorted(want)
    assert {r.doc_id for r in decontamination.drop_leaks(df, items).collect()} == {2, 4, 5, 6, 7}
    monkeypatch.setattr(decontamination, "BATCH_ITEMS", 1)
    assert {(r[0], r[1]) for r in decontamination.find_leaks(df, items).collect()} == want
    assert decontamination.find_leaks(df, items.limit(0)).count() == 0
    assert decontamination.find_leaks(df.limit(0), items).count() == 0
