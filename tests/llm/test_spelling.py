"""Spelling variants against a comparison of all words.  All texts are made up for the tests."""

import collections
import re

import numpy as np

from fabline.llm import spelling


def plain_variants(texts, min_length=5, min_count=3, ratio=2):
    small = lambda w: "".join(c.lower() if "A" <= c <= "Z" else c for c in w)
    counts = collections.Counter(small(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in counts.items() if len(w) >= min_length and c >= min_count}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    others = {w: [v for v in n if near(w, v)] for w in n}
    form = {}
    for w, near_words in others.items():
        best = min(near_words, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= ratio * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n[w], len(others[w]), n.get(form[w])) for w in n}


def variants(docs):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(docs).collect()}


def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch):
    rng = np.random.default_rng(2)
    base = ["".join(rng.choice(list("abcéÀz"), rng.integers(4, 9))) for _ in range(60)]
    texts = [None, "", "a b", "x" * 40_000 + " " + "x" * 39_999 + " ", "Straße÷STRASSE", "tab\tled\n" * 3]
    for w in base:
        at = int(rng.integers(0, len(w)))
        for v in (w, w.upper(), w[:at] + w[at + 1:], w[:at] + "a" + w[at:], w[:at] + "ÿ" + w[at + 1:]):
            texts.append(f"{v} " * int(rng.choice([1, 3, 4, 8, 20, 70])))
    texts += texts[3:4] * 2
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, word string, n int").repartition(3)
    want = plain_variants(texts)
    assert any(f and r != f for f, r, *_ in want.values()) and variants(docs) == want
    monkeypatch.setattr(spelling, "FILTER_BYTES", 64)            # far too small: more edits are shuffled, same result
    assert variants(docs) == want
    assert variants(docs.limit(0)) == {}


def test_a_full_filter_holds_every_word_and_few_others():
    rng = np.random.default_rng(3)
    letters = rng.integers(97, 123, (4000, 9)).astype(np.uint64)
    keys = spelling.mixed(spelling.sums(letters))
    shards = spelling.Shards({9: 2000})
    filters = np.zeros((int(shards.blocks.sum()), 8), np.uint32)
    slots = shards.slots(keys, 9)
    for j, factor in enumerate(spelling.FACTORS):
        bit = ((keys[:2000] & np.uint64(spelling.LOW)) * np.uint64(factor) & np.uint64(spelling.LOW)) >> np.uint64(27)
        np.bitwise_or.at(filters[:, j], slots[:2000].astype(int), np.uint32(1) << bit.astype(np.uint32))
    found = spelling.passing(filters, slots, keys)
    assert found[:2000].tolist() == list(range(2000)) and len(found) < 2000 + 40
