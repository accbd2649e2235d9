"""URL rules, source targets and the byte network against plain versions, and operators on empty tables."""

import os
import random

import numpy as np
import pytest

from subscope.llm.language_id import FILTERS, WIDTHS, WINDOW, ByteNetwork, Scorer
from subscope.llm.mixture import cyclic_weights, mix_sources, water_fill
from subscope.llm.storage import new_folder
from subscope.llm.token_counts import count_tokens
from subscope.llm.url_filter import UrlRule, judge_urls
from subscope.llm.vector_join import link_vectors
from subscope.llm.web_archive import find_captures, read_captures, url_key, write_archives, write_index


def test_rules_equal_a_plain_check(rows):
    r = random.Random(3)
    name = lambda: ".".join(r.choice(["a", "b", "ab", "A"]) for _ in range(r.randrange(1, 4)))
    path = lambda: "".join("/" + r.choice(["a", "ab", "", "é"]) for _ in range(r.randrange(1, 4)))
    rules = list({p: UrlRule(r.choice(["allow", "block"]), p) for p in (name().lower() + path() for _ in range(60))}.values())
    urls = [r.choice(["http://", "x://", "//"]) + name() + r.choice(["", path(), path()]) + r.choice(["", "?a/b", "#/a"]) for _ in range(3000)]

    def plain(url):
        rest = url.partition("://")[2].split("?")[0].split("#")[0]
        host, slash, tail = rest.partition("/")
        parts = [rule.pattern.partition("/") for rule in rules]
        fits = [rule for rule, (h, _, p) in zip(rules, parts) if ("." + host.lower()).endswith("." + h) and (slash + tail).startswith("/" + p)]
        best = min(fits, key=lambda x: (-len(x.pattern), x.verdict != "block", x.pattern), default=None)
        return (best.pattern, best.verdict) if best else (None, "allow")

    found = judge_urls(rows(list(enumerate(urls)), "page_id bigint, url string"), rules).collect()
    assert {f.page_id: (f.rule, f.verdict) for f in found} == {k: plain(u) for k, u in enumerate(urls)}
    assert len({f.rule for f in found}) > 20


@pytest.mark.parametrize("seed", range(4))
def test_targets_equal_repeated_clamping(rows, seed):
    r = random.Random(seed)
    sizes = {f"s{k}": int(10 ** r.uniform(0, 6)) for k in range(r.randrange(2, 12))}
    weights = {s: k % 3 + 1 for k, s in enumerate(sorted(sizes))}
    target, free, left = {}, set(sizes), float(sum(sizes.values()))
    while free:
        share = {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
        over = {s for s in free if share[s] > 3 * sizes[s]}
        target |= {s: 3.0 * sizes[s] for s in over} if over else share
        left, free = left - sum(3 * sizes[s] for s in over), free - over if over else set()
    found = water_fill(cyclic_weights(rows(list(sizes.items()), "source string, source_size bigint")), 3).collect()
    assert {f.source: f.target for f in found} == pytest.approx(target)


def test_added_up_filters_equal_single_ones():
    random_ = np.random.default_rng(4)
    draw = lambda *shape: random_.normal(size=shape).astype(np.float32)
    network = ByteNetwork(["a", "b", "c"], {w: draw(w, 256, FILTERS) for w in WIDTHS}, draw(len(WIDTHS) * FILTERS), draw(len(WIDTHS) * FILTERS, 3) / 10, draw(3))
    windows = random_.integers(0, 256, (5, WINDOW)).astype(np.uint8)
    for window, shares in zip(windows, Scorer(network).windows(windows)):
        tops = np.concatenate([
            np.max([sum(network.filters[w][k][window[at + k]] for k in range(w)) for at in range(WINDOW - w + 1)], axis=0) for w in WIDTHS
        ])
        scores = np.exp(np.maximum(tops + network.bias, 0) @ network.dense + network.dense_bias)
        assert shares == pytest.approx(scores / scores.sum(), abs=1e-4)


def test_empty_tables_give_no_rows(spark, rows):
    pages, folder = rows([], "page_id bigint, url string, html string"), new_folder(spark, "empty-archive")
    assert judge_urls(pages, [UrlRule("allow", "org/")]).count() == 0
    index = write_index(write_archives(pages, folder), folder)
    assert read_captures(find_captures(pages.select(url_key("url").alias("key")), index, folder), folder).count() == 0
    texts = rows([], "doc_id bigint, text string, source string")
    assert count_tokens(texts, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).count() == 0
    assert mix_sources(texts).count() == 0
    assert link_vectors(rows([], "vec_id bigint, embedding array<float>, label int"), 0.9).count() == 0
