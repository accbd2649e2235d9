"""The stages of the corpus pipeline on small made-up documents."""

import random

from corpus_pipeline import cut_repeated_passages, keep_one_of_similar, run


def test_repeated_rows_stay_once_and_keep_their_text(spark, rows):
    r = random.Random(5)
    texts = [" ".join(f"w{r.randrange(9000)}" for _ in range(90)) for _ in range(4)]
    # Made-up rows: 1 is repeated three times, 5 copies 2, 3 has two different texts, and two rows have no id.
    data = [(1, texts[0])] * 3 + [(2, texts[1]), (5, texts[1]), (3, texts[2]), (3, texts[3]), (None, "no id"), (None, "no id either"), (7, None), (8, "")]
    kept = keep_one_of_similar(spark, rows(data, "doc_id bigint, text string"), "")
    expected = [(1, texts[0]), (2, texts[1]), (3, texts[2]), (3, texts[3]), (None, "no id"), (None, "no id either"), (7, None), (8, "")]
    key = lambda row: (str(row[0]), str(row[1]))
    assert sorted(map(tuple, kept.collect()), key=key) == sorted(expected, key=key)
    assert sorted(map(tuple, cut_repeated_passages(spark, kept, "").collect()), key=key) == sorted(expected, key=key)


def test_texts_that_share_an_id_are_judged_apart(spark, rows):
    r = random.Random(6)
    x, y, z = (" ".join(f"w{r.randrange(9000)}" for _ in range(60)) for _ in range(3))
    # Made-up rows: 5 has a copy of 2's text and a text of its own; z comes without an id first.
    data = [(2, x), (5, x), (5, y), (None, z), (9, z), (None, x)]
    kept = keep_one_of_similar(spark, rows(data, "doc_id bigint, text string"), "")
    assert sorted(map(tuple, kept.collect())) == [(2, x), (5, y), (9, z)]


def test_documents_without_an_id_pass_all_stages(spark, rows, tmp_path):
    r = random.Random(7)
    text = lambda letters: " ".join("".join(r.choices(letters, k=6)) for _ in range(80))
    # Made-up languages of different letters; every third document has no id, and two of these hold the benchmark item.
    data = [(None if k % 3 == 0 else k, text("abcdefgh" if k % 2 else "opqrstuv"), "xa" if k % 2 else "xb", "web") for k in range(60)]
    item = " ".join(data[3][1].split()[20:40])
    data.append((None, f"{text('abcdefgh')} {item}", "xa", "web"))
    rows(data, "doc_id bigint, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    rows([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    mixed = run(spark, str(tmp_path)).collect()
    assert sorted((str(m.doc_id), m.text) for m in mixed) == sorted((str(d[0]), d[1]) for d in data if item not in d[1])


def test_columns_with_the_operators_names_stay_as_they_are(spark, rows, tmp_path):
    r = random.Random(8)
    text = lambda: " ".join("".join(r.choices("abcdefgh", k=6)) for _ in range(80))
    names = ["copies", "score", "lang_pred", "row_key", "n_words", "n_removed", "rest", "given", "row", "size", "target", "id"]
    schema = "doc_id bigint, text string, lang string, source string, " + ", ".join(f"{n} string" for n in names)
    data = [(k, text(), "xa", "web", *(f"{n} {k}" for n in names)) for k in range(20)]
    rows([(1, "an item of the benchmark")], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows(data, schema).write.parquet(f"{tmp_path}/documents.parquet")
    mixed = run(spark, str(tmp_path))
    assert mixed.columns == ["doc_id", "text", "lang", "source", *names, "repetition"]
    assert sorted(tuple(m)[:-1] for m in mixed.collect()) == data
    rows([], schema).write.mode("overwrite").parquet(f"{tmp_path}/documents.parquet")
    assert run(spark, str(tmp_path)).count() == 0
