"""URL rules, web archives and vector links against direct computation on small made-up rows."""

import hashlib

import numpy as np
import pytest

from subscope.llm.storage import new_folder
from subscope.llm.url_filter import UrlRule, judge_urls
from subscope.llm.vector_join import filters_for, link_vectors
from subscope.llm.web_archive import find_captures, read_captures, url_key, write_archives, write_index

PAGE = "page_id bigint, url string, html string"


def test_longest_rule_that_fits_wins(rows):
    rules = [UrlRule("allow", "org/"), UrlRule("block", "example.org/es/"), UrlRule("block", "example.org/en/1"), UrlRule("allow", "com/fr/"), UrlRule("block", "com/de/")]
    rules += [UrlRule("block", f"filler{k}.test/some/longer/path/{k}") for k in range(20)]
    cases = {
        "http://a.example.org/es/1": "example.org/es/", "https://EXAMPLE.org/en/12?x": "example.org/en/1", "http://example.org/en/2": "org/",
        "http://badexample.org/es/": "org/", "http://x.com/de/1": "com/de/", "http://xcom/de/1": None, "http://x.net/a.org/": None, "http://x.org": None,
        "http://x.com/fr/http://y.org/": "com/fr/", None: None, "no scheme.org/": None, "": None, "http://filler7.test/some/longer/path/7": "filler7.test/some/longer/path/7",
    }
    found = judge_urls(rows([(k, u) for k, u in enumerate(cases)], "page_id bigint, url string"), rules).collect()
    assert {r.page_id: r.rule for r in found} == dict(enumerate(cases.values()))
    assert all(r.verdict == {x.pattern: x.verdict for x in rules}.get(r.rule, "allow") for r in found)
    assert (found[1].host, found[1].path) == ("example.org", "/en/12")


def test_archives_give_back_every_page(spark, rows):
    long = "<p>é</p>" * 200
    pages = [(1, "http://b.org/x?q", long), (2, "http://a.org/", "short"), (3, "http://a.org/", long), (4, None, None), (5, "odd\n url", "short"), (-6, "http://a.org/", long + "!")]
    pages += [(k, f"http://h{k % 7}.net/{k % 50}", f"{k % 40}" * 700) for k in range(100, 2600)]
    table, folder = rows(pages, PAGE), new_folder(spark, "test-archive")
    index = write_index(write_archives(table, folder), folder)
    found = read_captures(find_captures(table.select(url_key("url").alias("key")), index, folder), folder).collect()
    latest = {}
    for k, _, html in pages:
        latest[html] = max(k, latest.get(html, k))
    assert len(found) == len(pages)
    records = {r.id: r for r in found}
    for k, _, html in pages:
        payload = (html or "").encode()
        other = latest[html] if len(payload) >= 1000 and latest[html] != k else None
        r = records[k]
        assert (r.payload_bytes, r.payload_digest, r.refers_to) == (len(payload), hashlib.sha1(payload).hexdigest(), other)
        assert (r.record_type, r.payload) == (("response", payload) if other is None else ("revisit", None))
    one = find_captures(rows([("org,a)/",), ("org,none)/",), (None,)], "key string"), index, folder)
    assert {r.id for r in one.collect()} == {2, 3, -6}


def test_vector_links_reach_the_recall(rows):
    random = np.random.default_rng(2)
    centres = random.normal(size=(60, 32))
    vectors = np.concatenate([centres, np.repeat(centres[:20], 6, axis=0) + random.normal(size=(120, 32)) * 0.2]).astype(np.float32)
    labels = [int(k % 2) for k in range(60)] + [int(k // 6 % 2) for k in range(120)]
    data = [(k, v.tolist(), label) for k, (v, label) in enumerate(zip(vectors, labels))]
    data += [(200, data[0][1], 0), (201, data[0][1], 1), (202, None, 0), (203, [0.0] * 32, 0), (204, [float("nan")] * 32, 0), (205, [None] * 32, 0), (206, data[0][1], None), (207, [], 0)]
    usable = {k: (np.array(v, dtype=float), label) for k, v, label in data if k < 202}
    cosine = lambda a, b: a @ b / np.linalg.norm(a) / np.linalg.norm(b)
    links = {k: sum(k != j and label == other and cosine(v, w) >= 0.9 for j, (w, other) in usable.items()) for k, (v, label) in usable.items()}
    found = {r.vec_id: r for r in link_vectors(rows(data, "vec_id bigint, embedding array<float>, label int"), 0.9).collect()}
    assert len(found) == len(data)
    assert all(found[k].n_links <= n for k, n in links.items())
    assert sum(found[k].n_links for k in links) >= 0.9 * sum(links.values())
    assert all(found[k].n_links == 0 and found[k].component_id == k and found[k].kept for k in range(202, 208))
    assert found[200].component_id == 0 and not found[200].kept


@pytest.mark.parametrize("directions", [4, 16])
def test_uneven_vectors_share_filters_too(directions):
    random = np.random.default_rng(3)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    for scale in (np.ones(64), np.repeat([3.0, 1.0], 32), np.repeat([1.0, 0.0], 32), 0.9 ** np.arange(64)):
        one, way = unit(random.normal(size=(1000, 64)) * scale), random.normal(size=(1000, 64)) * scale
        two = 0.93 * one + np.sqrt(1 - 0.93**2) * unit(way - (way * one).sum(axis=1, keepdims=True) * one)
        met = [set(zip(*map(np.ndarray.tolist, filters_for(64, 0.93, directions).decode(v)))) for v in (one, two)]
        assert len({row for row, _ in met[0] & met[1]}) >= 900
