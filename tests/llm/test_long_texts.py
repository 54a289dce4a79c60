"""Texts of a million characters and pages that leave their markup open.  All of them are made up for the tests."""

import os
import time

import numpy as np
import pytest
import tiktoken

from fabline.llm import bpe, html_text, languages, licenses
from fabline.llm.license_texts import TEXTS

LONG = "This paragraph has quite a number of words, so that it reads like the text of an article to anyone who looks."


def article(page):
    blocks = html_text.text_blocks(page)
    kept = html_text.block_classifier().predict(html_text.block_features(blocks)) if blocks else []
    return " ".join(b.text for b, keep in zip(blocks, kept) if keep)


def test_one_run_of_a_million_letters_encodes_like_the_library():
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    whole = tiktoken.Encoding("whole", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})
    rng = np.random.default_rng(1)
    start = time.time()
    for run in ("".join(rng.choice(list("abcdefgh"), 1_000_000)), "a" * 100_001):
        assert bpe.merge_pairs(run.encode(), ranks) == whole.encode_ordinary(run)
    assert time.time() - start < 60
    for size in rng.integers(1, 12, 3000):
        run = "".join(rng.choice(list("aeiouéßnrstlxy漢'1 "), size))
        assert bpe.merge_pairs(run.encode(), ranks) == whole.encode_ordinary(run)


def test_a_million_blank_lines_around_a_license(spark):
    blank = "\n" * 1_000_000
    rows = [(1, blank), (2, f"{blank}Copyright 2020 Someone{' ' * 1_000_000}\n{TEXTS['MIT']}{blank}"), (3, " " * 1_000_000 + "x")]
    start = time.time()
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id int, text string"))
    assert {r.doc_id: r.text_license for r in found.collect()} == {1: None, 2: "MIT", 3: None}
    assert time.time() - start < 60


@pytest.mark.parametrize("markup", ["<p ", '<p title="x', "<!", "<div>", "<script ", "<a href='", "<div><b class=x></i>"])
def test_pages_of_open_markup_end_within_seconds(markup):
    start = time.time()
    assert article(f"<article><p>{LONG}</p></article>" + markup * (1_000_000 // len(markup))) == LONG
    assert time.time() - start < 20


@pytest.mark.parametrize("name", ["comments", "ad", "cookie-notice", "sidebar"])
def test_length_does_not_make_comments_or_adverts_text(name):
    other = f"<div class='{name}'><p>{LONG * 12}</p></div>"
    assert article(f"<div><h1>Head line</h1><p>{LONG}</p>{other}<p>{LONG}</p></div>") == f"Head line {LONG} {LONG}"
    assert article(f"<article><p>{LONG}</p></article>{other}") == LONG
    if name != "sidebar":
        assert article(f"<article><p>{LONG}</p></article><div class='{name}'><article><p>{LONG}</p></article></div>") == LONG


def test_articles_keep_their_text():
    inputs = "<input type=hidden name=state value=1>"
    assert article(f"<body><form id='page' action=x>{inputs}<div><h2>Head</h2><p>{LONG}</p><p>Yes.</p></div></form></body>") == f"Head {LONG} Yes."
    assert article(f"<article><p title=it's>{LONG}</p><p>It's so.</p></article>") == f"{LONG} It's so."
    heads = [f"<h2><a href=/{i}>Linked head {i}</a></h2><p>{LONG}</p>" for i in range(2)]
    assert article(f"<article>{''.join(heads)}</article>") == f"Linked head 0 {LONG} Linked head 1 {LONG}"
    assert article(f"<article><p>{LONG}</p><form><label>Your mail</label><input name=m><button>Go</button></form></article>") == LONG


def test_numbers_are_no_letters(spark):
    docs = spark.createDataFrame([(i, t, "en" if i < 8 else "de") for i, t in enumerate(["the words of one language"] * 8 + ["die Wörter der anderen"] * 8 + ["²", "½ ③", "Ⅷ", "x²"])],
                                 "doc_id long, text string, lang string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in languages.label_languages(docs).collect()}
    assert [found[i] for i in (16, 17, 18)] == [("und", 0.0)] * 3 and found[19][0] != "und"
    assert languages.label_languages(docs.limit(0)).count() == 0
