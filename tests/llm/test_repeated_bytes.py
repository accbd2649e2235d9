"""Cutting repeated byte strings against a brute-force count of all windows."""

import random
from collections import Counter

import pytest

from subscope.llm import repeated_bytes
from subscope.llm.repeated_bytes import cut_repeated_bytes

COLUMNS = "doc_id bigint, text string, n_spans string"


def brute_force(texts, length):
    windows = Counter(t[k : k + length] for t in texts for k in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = [False] * len(t)
        for k in range(len(t) - length + 1):
            if windows[t[k : k + length]] > 1:
                gone[k : k + length] = [True] * length
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out.append((kept, len(t), sum(gone), sum(g and not before for before, g in zip([False, *gone], gone))))
    return out


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with copies, near copies, shared passages of about the window's length, periodic stretches and odd rows."""
    r = random.Random(8)
    line = lambda n: "".join(r.choice("abcdefgh é") for _ in range(n))
    out = [line(r.randrange(10, 900)) for _ in range(40)]
    passage = line(400)
    for k in range(60):
        base = list(out[k % 40])
        base[r.randrange(len(base))] = "Z"
        out.append("".join(base))
        at = r.randrange(200)
        out.append(line(r.randrange(60)) + passage[at : at + r.randrange(90, 230)] + line(r.randrange(60)))
    return [*out, *out[:5], "x" * 700, "ab" * 300, "x" * 99, "x" * 100, None, "", line(5000), out[0] + out[1]]


@pytest.mark.parametrize("length, block", [(100, 2 << 20), (200, 701), (64, 64)])
def test_cuts_equal_brute_force(rows, texts, monkeypatch, length, block):
    monkeypatch.setattr(repeated_bytes, "BLOCK_BYTES", block)
    expected = brute_force([(t or "").encode() for t in texts], length)
    found = cut_repeated_bytes(rows([(k, t, "x") for k, t in enumerate(texts)], COLUMNS), length=length).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in found} == dict(enumerate(expected))


@pytest.mark.parametrize("large", [1, 5, 1 << 14])
def test_buckets_share_equal_windows(spark, rows, texts, monkeypatch, large):
    """With three stretches to a batch, equal windows of a divided token lie in different buckets."""
    monkeypatch.setattr(repeated_bytes, "LARGE_TOKEN", large)
    expected = brute_force([(t or "").encode() for t in texts], 100)
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "3")
    try:
        found = cut_repeated_bytes(rows([(k, t, "x") for k, t in enumerate(texts)], COLUMNS), length=100).collect()
    finally:
        spark.conf.set(name, before)
    assert {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in found} == dict(enumerate(expected))


def test_repeated_rows_and_empty_tables(rows):
    text = "one row, stored twice: " + "".join(chr(97 + k * k % 26) for k in range(100))
    found = cut_repeated_bytes(rows([(1, text, None), (1, text, None), (None, text[:60], None)], COLUMNS), length=100).collect()
    assert sorted((r.n_removed, bytes(r.kept)) for r in found) == [(0, text[:60].encode()), (len(text), b""), (len(text), b"")]
    assert cut_repeated_bytes(rows([], COLUMNS)).count() == 0
    with pytest.raises(ValueError):
        cut_repeated_bytes(rows([], COLUMNS), length=10)
