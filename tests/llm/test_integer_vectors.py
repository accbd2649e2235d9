"""Hard negatives and vector codes against direct computation in Python integers."""

import hashlib
import math

import numpy as np
import pytest

from subscope.llm.hard_negatives import CoverTree, mine_negatives
from subscope.llm.integer_vectors import exact_products
from subscope.llm.vector_codes import compress_vectors

VECTORS = "vec_id bigint, embedding array<float>, label int, code string, part int"


def made_up_vectors(count, length, seed=1):
    """Clustered and scattered vectors with equal ones among them, then odd rows."""
    random = np.random.default_rng(seed)
    centres = random.normal(size=(12, length))
    values = centres[random.integers(0, 12, count)] * 0.7 + random.normal(size=(count, length)) * random.choice([0.1, 0.5], (count, 1))
    values[5:9] = values[4]
    rows = [(int(k), v.astype(np.float32).tolist(), int(random.integers(0, 4)), "x", 1) for k, v in enumerate(values)]
    odd = [None, [None] * length, [float("nan")] * length, [float("inf")] * length]
    return rows + [(count + k, v, 1, "x", 1) for k, v in enumerate(odd)] + [(count + 10, rows[3][1], None, "x", 1), (count + 11, [0.0] * length, 1, "x", 1)]


def integers(row):
    return [math.floor(256 * x) for x in row[1]]


def usable(row):
    return row[1] is not None and all(x is not None and math.isfinite(x) for x in row[1])


def test_products_are_exact_beyond_floating_point():
    random = np.random.default_rng(2)
    for size, most in ((7, 2**29), (64, 2**28), (3, 2**10), (1, 2**31), (5, 1)):
        a, b = random.integers(-most, most, (2, 20, size))
        expected = [[sum(int(x) * int(y) for x, y in zip(v, w)) for w in b] for v in a]
        assert exact_products(a, b).tolist() == expected
    assert exact_products(np.full((1, 1), -(2**62)), np.full((1, 1), 1)).tolist() == [[-(2**62)]]
    assert exact_products(np.zeros((0, 4), dtype=np.int64), np.zeros((2, 4), dtype=np.int64)).shape == (0, 2)


def test_tree_bounds_hold_for_every_row():
    random = np.random.default_rng(3)
    vectors = np.concatenate([random.integers(-50, 50, (300, 5)), random.integers(200, 230, (400, 5)), np.zeros((2, 5), dtype=np.int64)])
    tree, queries = CoverTree(vectors), random.integers(-99, 99, (30, 5)).astype(float)
    waiting, leaves = [tree.root], []
    while waiting:
        node = waiting.pop()
        low, high = tree.bounds(node, queries, np.linalg.norm(queries, axis=1))
        scores = queries @ vectors[node.rows].T
        assert (scores >= low[:, None]).all() and (scores <= high[:, None]).all()
        waiting.extend(node.children)
        leaves.extend([] if node.children else node.rows.tolist())
    assert sorted(leaves) == list(range(len(vectors))) and tree.root.children


@pytest.mark.parametrize("count, length", [(700, 6), (250, 1)])
def test_hard_negatives_equal_brute_force(rows, monkeypatch, count, length):
    monkeypatch.setattr("subscope.llm.hard_negatives.TREE_ROWS", 200)
    monkeypatch.setattr("subscope.llm.hard_negatives.BLOCK_QUERIES", 50)
    data = made_up_vectors(count, length)
    known = {r[0]: (integers(r), r[2]) for r in data if usable(r) and r[2] is not None}
    expected = set()
    for anchor in (k for k in known if k % 9 == 0):
        vector, label = known[anchor]
        score = {k: sum(x * y for x, y in zip(vector, v)) for k, (v, _) in known.items() if k != anchor}
        ranked = sorted(score, key=lambda k: (-score[k], k))
        for positive in [k for k in ranked if known[k][1] == label][:5]:
            fits = [k for k in ranked if known[k][1] != label and 30 * score[positive] <= 100 * score[k] <= 90 * score[positive]]
            expected |= {(anchor, positive, n + 1, k, score[positive], score[k]) for n, k in enumerate(fits[:10])}
    table = rows([*data, data[0], (None, data[0][1], 1, "x", 1), (90000, [1.0] * (length + 1), 1, "x", 1)], VECTORS)
    found = mine_negatives(table, lambda id: id % 9 == 0).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def brute_codes(data, parts, entries, rounds):
    data = sorted((r for r in data if usable(r)), key=lambda r: r[0])
    cut = lambda v: [tuple(v[p * len(v) // parts : (p + 1) * len(v) // parts]) for p in range(parts)]
    pieces = {r[0]: cut(integers(r)) for r in data}
    books = [[pieces[r[0]][p] for r in data[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    near = lambda piece, book: min(range(len(book)), key=lambda e: (distance(piece, book[e]), e))
    for _ in range(rounds):
        for p, book in enumerate(books):
            held = [[] for _ in book]
            for v in pieces.values():
                held[near(v[p], book)].append(v[p])
            books[p] = [tuple(sum(x) // len(h) for x in zip(*h)) if h else old for h, old in zip(held, book)]
    codes = {k: [near(v[p], books[p]) for p in range(parts)] for k, v in pieces.items()}
    errors = {k: sum(distance(v[p], books[p][codes[k][p]]) for p in range(parts)) for k, v in pieces.items()}
    of_label = {label: sum(errors[r[0]] for r in data if r[2] == label) for label in {r[2] for r in data}}
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return {r[0]: ("".join(f"{c:02x}" for c in codes[r[0]]), errors[r[0]], of_label[r[2]], digest) for r in data}


def test_codes_equal_brute_force(rows):
    data = made_up_vectors(400, 8)
    found = compress_vectors(rows([*data, (9000, [], 1, "x", 1), (9001, [1.0], 1, "x", 1)], VECTORS), parts=4, entries=20).collect()
    assert {r.vec_id: tuple(r)[1:] for r in found} == brute_codes(data, 4, 20, 2)
    few = data[:3] + data[:1]
    assert len(compress_vectors(rows(few, VECTORS), parts=4).collect()) == 4
    with pytest.raises(ValueError):
        compress_vectors(rows(data, VECTORS), parts=3)


def test_tables_without_usable_vectors_give_no_rows(rows):
    for data in ([], [(1, None, 1, "x", 1)]):
        table = rows(data, VECTORS)
        assert compress_vectors(table).count() == 0
        assert mine_negatives(table, lambda id: id % 2 == 0).count() == 0
