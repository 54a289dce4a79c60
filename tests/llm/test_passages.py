"""Removal of repeated passages against a count of all runs of words.  All texts are made up for the tests."""

import collections

import numpy as np
import pytest

from fabline.llm import passages


def plain_removal(texts, window):
    words = [(t or "").encode().split() for t in texts]
    runs = collections.Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = {i + k for i in range(len(w) - window + 1) if runs[tuple(w[i:i + window])] > 1 for k in range(window)}
        out.append((len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    return out


@pytest.mark.parametrize("shard_words", [60_000, 40])            # the second counts the runs of nearly every anchor
def test_removal_equals_a_count_of_all_runs(spark, monkeypatch, shard_words):
    monkeypatch.setattr(passages, "SHARD_WORDS", shard_words)
    rng = np.random.default_rng(5)
    some = lambda n: " ".join(rng.choice(["a", "b", "É", "d\xa0d", "漢"], n))
    common = [some(40) for _ in range(5)]
    texts = [None, "", " \n ", "one", "same " * 30, "ab cd " * 50, common[0], common[0], some(20_000)]
    for _ in range(60):
        texts.append("\t".join(common[i] if i < 5 else some(int(rng.integers(1, 30))) for i in rng.integers(0, 15, 4)))
    rows = [(i if i else None, t, 7, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found int, start string").repartition(4)
    out = {r.doc_id or 0: (r.n_words, r.n_removed, r.text) for r in passages.remove_repeated_passages(docs, window=12).collect()}
    assert out == dict(enumerate(plain_removal(texts, 12)))


def test_repeated_rows_and_empty_tables(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text[:-5] + " end"), (3, "short")], "doc_id int, text string")
    found = passages.remove_repeated_passages(docs, window=50)
    assert sorted((r.doc_id, r.n_removed, r.text) for r in found.collect()) == [(1, 60, ""), (1, 60, ""), (2, 58, "w5 end"), (3, 0, "short")]
    empty = passages.remove_repeated_passages(docs.limit(0))
    assert empty.columns == ["doc_id", "n_words", "n_removed", "text"] and empty.count() == 0


def test_automaton_counts_places_of_every_sequence():
    rng = np.random.default_rng(6)
    for _ in range(100):
        lists = [(rng.integers(0, 3, rng.integers(1, 20)).tolist(), int(rng.integers(1, 3))) for _ in range(5)]
        automaton = passages.SuffixAutomaton()
        counts = collections.Counter()
        for words, places in lists:
            automaton.add(words, places)
            for i in range(len(words) - 3):
                counts[tuple(words[i:i + 4])] += places
        automaton.close()
        for words, _ in lists:
            assert automaton.repeated(words, 4) == sum(1 << i for i in range(len(words) - 3) if counts[tuple(words[i:i + 4])] > 1)
