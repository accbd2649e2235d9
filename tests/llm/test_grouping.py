"""Connected groups of links, compared with a walk over the same links."""

import random

from subscope.llm.grouping import components


def walked(links):
    near = {}
    for a, b in links:
        if a is not None and b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    least = {}
    for start in sorted(near):
        waiting = [start]
        while waiting:
            at = waiting.pop()
            if at not in least:
                least[at] = start
                waiting.extend(near[at])
    return least


def grouped(frame):
    """Ids other than their group's smallest are returned once each; the smallest may be left out."""
    found = [tuple(r) for r in components(frame).select("id", "component").collect()]
    assert len(found) == len({i for i, _ in found})
    return dict(found) | {c: c for _, c in found}


def test_chains_rings_stars_and_odd_links(spark, rows):
    r = random.Random(3)
    ids = r.sample(range(-500, 500), 60)
    chain = list(zip(ids[:30], ids[1:30]))
    ring = list(zip(ids[30:40], ids[31:40] + ids[30:31]))
    star = [(ids[40], i) for i in ids[41:]]
    odd = [(2000, 2000), (None, 5), (2001, None), chain[0], chain[0][::-1]]
    links = chain + ring + star + odd
    assert grouped(rows(links, "a bigint, b bigint")) == walked(links)


def test_random_links(spark, rows):
    r = random.Random(4)
    links = [(r.randrange(300), r.randrange(300)) for _ in range(140)]
    assert grouped(rows(links, "a bigint, b bigint")) == walked(links)


def test_no_links(spark, rows):
    assert grouped(rows([], "a bigint, b bigint")) == {}
    assert grouped(rows([(1, 1)], "a bigint, b bigint")) == {}
