"""Text operators against brute force on small made-up texts with nulls, copies and empty tables."""

import math
import os
import random
import re
from collections import Counter
from itertools import combinations

import pytest

from subscope.llm.backoff_scores import score_documents
from subscope.llm.benchmark_leaks import find_leaks
from subscope.llm.language_id import identify_language, train_on
from subscope.llm.mixture import cyclic_weights, mix_sources, water_fill
from subscope.llm.repeated_spans import SuffixAutomaton, remove_repeats
from subscope.llm.shingle_join import link_similar
from subscope.llm.token_counts import WordCounts, count_tokens

TEXT = "doc_id bigint, text string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(random, count, vocabulary=5000):
    return [f"w{random.randrange(vocabulary)}" for _ in range(count)]


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: unique ones, near copies, exact copies, shared passages, a periodic text and odd rows."""
    r = random.Random(3)
    out = [" ".join(words(r, r.randrange(3, 120))) for _ in range(60)]
    passage = words(r, 60)
    for k in range(25):
        base = out[k].split()
        base[r.randrange(len(base))] = "changed"
        out.append(" ".join(base))
        out.append(" ".join(words(r, 20) + passage[k % 20 :] + words(r, 5)))
    out += [out[0]] * 12 + ["a b " * 200, None, "", " \n\t", "One", "one", "É x\x0by", "x" * 5000, "two  words"]
    return list(enumerate(out))


def components(ids, links):
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


@pytest.mark.parametrize("length, percent", [(3, 90), (5, 80), (2, 40), (2, 20)])
def test_similar_groups_equal_brute_force(rows, texts, length, percent):
    sets = {}
    for i, text in texts:
        w = WORD.findall((text or "").replace("O", "o"))
        sets[i] = {tuple(w[k : k + length]) for k in range(max(1, len(w) - length + 1))} if w else set()
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    expected = components(sets, links)
    found = link_similar(rows([(*t, "x") for t in texts], TEXT + ", component_id string"), length=length, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), expected[i]) for i in sets}


@pytest.mark.parametrize("length", [12, 35, 65, 74])
def test_repeated_passages_equal_brute_force(rows, texts, length):
    r = random.Random(9)
    passage = words(r, 160)
    # Made-up texts that share runs of 60 to 100 words of one passage.
    more = [" ".join(words(r, 9) + passage[k : k + 60 + k % 41] + words(r, 9)) for k in range(60)]
    texts = [*texts, *enumerate(more, start=len(texts))]
    split = {i: WORD.findall(t or "") for i, t in texts}
    windows = Counter(tuple(w[k : k + length]) for w in split.values() for k in range(len(w) - length + 1))
    expected = {}
    for i, w in split.items():
        gone = {k + j for k in range(len(w) - length + 1) if windows[tuple(w[k : k + length])] > 1 for j in range(length)}
        expected[i] = (len(w), len(gone), [x for k, x in enumerate(w) if k not in gone])
    found = remove_repeats(rows([(*t, 1) for t in texts], TEXT + ", n_words int"), length=length).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, WORD.findall(r.text or "")) for r in found} == expected
    assert {r.doc_id for r in found if r.text is None} == {i for i, t in texts if t is None}


def test_suffix_automaton_finds_the_longest_match():
    r = random.Random(1)
    passages = [[r.randrange(3) for _ in range(r.randrange(1, 25))] for _ in range(8)]
    automaton = SuffixAutomaton()
    for passage in passages:
        automaton.add(passage)
    known = {tuple(p[a:b]) for p in passages for a in range(len(p)) for b in range(a + 1, len(p) + 1)}
    stream = [r.randrange(3) for _ in range(300)]
    expected = [max((n for n in range(1, min(k + 1, 25) + 1) if tuple(stream[k + 1 - n : k + 1]) in known), default=0) for k in range(len(stream))]
    assert automaton.matches(stream) == expected


@pytest.mark.parametrize("order, part, ranges", [(1, 8 << 20, 32 << 20), (2, 3000, 9000), (3, 3000, 9000), (3, 8 << 20, 900)])
def test_scores_equal_brute_force(rows, texts, monkeypatch, order, part, ranges):
    monkeypatch.setattr("subscope.llm.backoff_scores.PART_BYTES", part)
    monkeypatch.setattr("subscope.llm.backoff_scores.RANGE_BYTES", ranges)
    split = {i: WORD.findall(t or "") for i, t in texts}
    grams = lambda w: Counter(tuple(w[k : k + n]) for n in range(order + 1) for k in range(len(w) - max(n, 1) + 1))
    own = {i: grams(w) for i, w in split.items()}
    total = Counter()
    for counts in own.values():
        total.update(counts)
    expected = {}
    for i, w in split.items():
        expected[i] = 0.0
        for k in range(len(w)):
            longest = min(order, k + 1)
            score = 0.4**longest / max(1, total[()] - own[i][()])
            for n in range(longest, 0, -1):
                gram = tuple(w[k + 1 - n : k + 1])
                if total[gram] > own[i][gram]:
                    score = 0.4 ** (longest - n) * (total[gram] - own[i][gram]) / (total[gram[:-1]] - own[i][gram[:-1]])
                    break
            expected[i] += math.log(score)
    found = {r.doc_id: r for r in score_documents(rows(texts, TEXT), order=order).collect()}
    assert {i: r.log_score for i, r in found.items()} == pytest.approx(expected)
    assert {i for i, r in found.items() if r.mean_log_score is None} == {i for i, w in split.items() if not w}


def test_leaks_found_with_edits_and_not_elsewhere(rows):
    r = random.Random(5)
    items = [(k, " ".join(words(r, 20 + 5 * k))) for k in range(8)] + [(90, None), (91, "too short")]
    documents, planted = [], {}
    for k in range(80):
        body = words(r, 50)
        if k % 2:
            item = k % 8
            leak = items[item][1].split()
            for _ in range(len(leak) // 10):
                leak[r.randrange(len(leak))] = "EDIT"
            planted[k] = item
            body[25:25] = leak
        documents.append((k, " ".join(body).upper() if k % 3 else " ".join(body)))
    documents += [(500, None), (501, ""), (502, "too short")]
    found = find_leaks(rows(documents, TEXT), rows(items, "item_id bigint, text string")).collect()
    assert {(x.doc_id, x.item_id) for x in found} == {*planted.items(), (502, 91)}
    assert all(abs(x.begin - 25) <= 4 if x.item_id != 91 else (x.begin, x.end, x.edits) == (0, 2, 0) for x in found)


def test_token_counts_equal_the_library(rows, texts):
    import sentencepiece

    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    found = {r.doc_id: r for r in count_tokens(rows(texts, TEXT), file, limit=100).collect()}
    for i, text in texts:
        tokens = len(model.encode(text or ""))
        assert (found[i].n_bytes, found[i].n_tokens, found[i].over_limit) == (len((text or "").encode()), tokens, tokens > 100)
    r, parts = random.Random(2), [" ", "  ", "\n", "a", "the", "é", "漢", "▁", "<s>", "12", "😀", "\x00", "　", "ing"]
    counts = WordCounts(open(file, "rb").read())
    for _ in range(3000):
        text = "".join(r.choices(parts, k=r.randrange(10)))
        assert counts.of_text(text) == len(model.encode(text)), repr(text)


def test_targets_fill_up_to_the_cap(rows):
    sources = rows([("a", 100), ("b", 10), ("c", 400), (None, 90), ("z", 0)], "source string, source_size bigint")
    found = {r.source: r for r in water_fill(cyclic_weights(sources), 3).collect()}
    assert [found[s].weight for s in ("a", "b", "c", "z", None)] == [1, 2, 3, 1, 2]
    # b and z stop at their caps of 30 and 0; 570 is shared 1 : 3 : 2, where null stops at 190 of its 270.
    assert [round(found[s].target, 6) for s in ("a", "b", "c", "z", None)] == [95, 30, 285, 0, 190]


def test_mix_comes_near_targets_and_repeats(rows, spark):
    r = random.Random(4)
    data = [(k, " ".join(["w"] * r.randrange(1, 60)), r.choice(["a", "a", "b", None])) for k in range(900)] + [(1000, None, "a"), (1001, "x", "new")]
    table = rows(data, TEXT + ", source string")
    first, again = ({x.doc_id: x for x in mix_sources(t).collect()} for t in (table, table.repartition(3)))
    assert {k: x.copies for k, x in first.items()} == {k: x.copies for k, x in again.items()}
    taken, target = Counter(), {}
    for k, _, source in data:
        taken[source] += first[k].size * first[k].copies
        target[source] = first[k].target
        assert 0 <= first[k].copies <= 3
    assert all(abs(taken[s] - target[s]) <= 60 for s in target)


def test_languages_are_told_apart_on_held_out_text(rows):
    r = random.Random(6)
    # Made-up languages: each draws its words from syllables of its own.
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "er", "ung", "ei"], "cc": ["ção", "que", "nh", "os"]}
    make = lambda lang: " ".join("".join(r.choices(syllables[lang], k=3)) for _ in range(60))
    data = [(k, make(lang), lang) for k, lang in enumerate(r.choices(list(syllables), k=240))]
    table = rows(data, TEXT + ", lang string")
    network = train_on(table, table.doc_id < 180)
    odd = rows([(900, None), (901, ""), (902, "123 ?!")], TEXT)
    found = {x.doc_id: x for x in identify_language(table.drop("lang").union(odd), network).collect()}
    assert sum(found[k].lang_pred == lang for k, _, lang in data[180:]) >= 59
    assert all(found[k].lang_pred == "und" and found[k].score == 0 for k in (900, 901, 902))


def test_empty_tables(rows):
    none = rows([], TEXT + ", lang string, source string")
    assert train_on(none, none.doc_id > 0) is None
    items = rows([(1, "x")], "item_id bigint, text string")
    for result in (link_similar(none), remove_repeats(none), score_documents(none), find_leaks(none, items), mix_sources(none), identify_language(none, None)):
        assert result.count() == 0
