"""The score job counts word order beyond neighbours."""

import math

from subscope.llm.jobs import document_scores


def test_the_word_before_the_last_one_counts(spark, rows, tmp_path):
    texts = ["a b c", "a b c", "d b e", "d b e", "a b e"]
    rows(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r.log_score for r in document_scores(spark, str(tmp_path)).collect()}
    # No other text has "a b e", so "e" after "b" counts, with the penalty.
    assert math.isclose(found[4], math.log(2 / 12) + math.log(0.4 * 2 / 4))
