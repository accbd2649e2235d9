"""Benchmark items of every length are found in documents."""

import numpy as np

from corpus_pipeline import drop_benchmark_leaks
from subscope.llm.benchmark_leaks import find_leaks, most_edits


def test_long_items_with_the_most_edits_are_found(rows):
    random = np.random.default_rng(4)
    made_up = lambda count: [f"w{k}" for k in random.integers(0, 5000, count)]
    items, documents = [], []
    for k, length in enumerate(np.repeat([41, 100, 200, 400], 25)):
        item = made_up(length)
        changed = list(item)
        for place in random.choice(length, most_edits(length), replace=False):
            changed[place] = "changed"
        items.append((k, " ".join(item)))
        documents.append((k, " ".join(made_up(60) + changed + made_up(60))))
    found = find_leaks(rows(documents, "doc_id bigint, text string"), rows(items, "item_id bigint, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(k, k) for k in range(len(items))}


def test_short_items_are_found_verbatim(spark, rows, tmp_path):
    items = rows([(1, "Who wrote Hamlet?"), (2, "yes"), (3, ""), (4, None)], "item_id bigint, text string")
    documents = rows([(1, "Quiz: who wrote Hamlet? Yes or no"), (2, "who wrote"), (3, "Hamlet? yes"), (4, "who wrote Macbeth?"), (5, None)], "doc_id bigint, text string")
    assert sorted(map(tuple, find_leaks(documents, items).collect())) == [(1, 1, 1, 4, 0), (1, 2, 4, 5, 0), (3, 2, 1, 2, 0)]
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    assert sorted(r.doc_id for r in drop_benchmark_leaks(spark, documents, str(tmp_path)).collect()) == [2, 3, 4, 5]
