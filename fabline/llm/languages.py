"""Language of texts by known words, with shorter and shorter n-grams for the others.

A word seen in training scores by its log frequency in each language.  An unseen
word scores by the longest of its character n-grams that are known, word ends
included; if none of a length is known, the next shorter length is tried.  A
text's language is the one with the highest sum over all of its words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fabline.llm.texts import arrow_texts
from fabline.session import materialize

#: Letters, and signs such as fractions and Roman numerals, which are taken out when a word is first seen.
WORDS = re.compile(r"[^\W\d_]+")
LONGEST = 5
#: Words kept with their scores per worker process; beyond it the cache starts anew.
CACHE_WORDS = 500_000
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Log frequencies per language of words and of n-grams (written with their word ends as blanks)."""

    languages: list[str]
    words: dict[str, np.ndarray]
    grams: dict[str, np.ndarray]
    cache: dict[str, np.ndarray] = field(default_factory=dict)

    def word_scores(self, word: str) -> np.ndarray:
        if (found := self.words.get(word)) is not None:
            return found
        marked = f" {word} "
        for n in range(min(LONGEST, len(marked)), 0, -1):
            known = [g for i in range(len(marked) - n + 1) if (g := self.grams.get(marked[i:i + n])) is not None]
            if known:
                return np.mean(known, 0)
        return np.zeros(len(self.languages))

    def run_scores(self, run: str) -> np.ndarray | None:
        """Scores of the words that a run of word characters holds, None without a letter."""
        if run.isalpha():
            return self.word_scores(run)
        words = "".join(c if c.isalpha() else " " for c in run).split()
        return np.sum([self.word_scores(w) for w in words], 0) if words else None

    def predict(self, text: str) -> tuple[str, float]:
        """Language and its probability among the known ones; (und, 0) without a letter."""
        if not self.languages:
            return UNKNOWN, 0.0
        if len(self.cache) > CACHE_WORDS:
            self.cache.clear()
        cache = self.cache
        rows = []
        for run in WORDS.findall(text.lower()):
            row = cache.get(run)
            if row is None:
                row = self.run_scores(run)
                if row is None:
                    continue
                cache[run] = row
            rows.append(row)
        if not rows:
            return UNKNOWN, 0.0
        total = np.sum(rows, 0)
        chance = np.exp(total - total.max())
        best = int(chance.argmax())
        return self.languages[best], float(chance[best] / chance.sum())


def sample_per_language(labelled: DataFrame, per_language: int) -> DataFrame:
    """About ``per_language`` rows of each language, chosen by a digest of the text.

    Copies of a text are chosen together, so a text with very many can make the sample larger.
    """
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("n"))
    return (labelled.join(F.broadcast(sizes), "lang")
            .where(F.pmod(F.xxhash64("text"), F.col("n")) < per_language).drop("n"))


def _log_frequencies(counts: DataFrame, languages: list[str], least: int) -> dict[str, np.ndarray]:
    """Smoothed log frequency per language of each item that was seen ``least`` times or more."""
    rows = counts.groupBy("item").agg(F.sum("n").alias("total"), F.map_from_entries(
        F.collect_list(F.struct("lang", "n"))).alias("by")).where(F.col("total") >= least).select("item", "by").toArrow()
    at = {lang: i for i, lang in enumerate(languages)}
    table = np.zeros((rows.num_rows, len(languages)))
    for i, by in enumerate(rows["by"].to_pylist()):
        for lang, n in by:
            table[i, at[lang]] = n
    scores = np.log((table + 0.5) / (table.sum(0) + 0.5 * len(table) + 1))
    return dict(zip(rows["item"].to_pylist(), scores))


def train(labelled: DataFrame, per_language: int = 4000, least_words: int = 4, least_grams: int = 8) -> LanguageModel:
    """Model from ``text`` and ``lang`` of at most about ``per_language`` rows per language.

    Rows without text or language are left out.  The model holds the words seen
    ``least_words`` times and the n-grams in words seen ``least_grams`` times, so its
    size is bounded by the sample, not by the corpus.
    """
    sample = sample_per_language(labelled.select("lang", "text").dropna(), per_language)
    words = materialize(
        sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0)).alias("item"))
        .groupBy("lang", "item").agg(F.count("*").alias("n")), "language-words")
    languages = [r.lang for r in words.select("lang").distinct().orderBy("lang").collect()]
    marked = F.concat(F.lit(" "), F.col("item"), F.lit(" "))
    lengths = F.sequence(F.lit(1), F.least(F.lit(LONGEST), F.length(marked)))
    grams = F.flatten(F.transform(lengths, lambda k: F.transform(
        F.sequence(F.lit(1), F.length(marked) - k + 1), lambda i: F.substring(marked, i, k))))
    gram_counts = (words.select("lang", "n", F.explode(grams).alias("item")).where(F.col("item") != " ")
                   .groupBy("lang", "item").agg(F.sum("n").alias("n")))
    return LanguageModel(languages, _log_frequencies(words, languages, least_words),
                         _log_frequencies(gram_counts, languages, least_grams))


def predict_languages(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns of every row with lang_pred and score (0 to 1), from the whole ``text`` alone.

    A null text, or one without a letter, is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    keep = keep or ["doc_id"]
    row = F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in arrow_texts(batches):
            found = [shared.value.predict(t) for t in texts]
            yield pa.RecordBatch.from_arrays([rows, pa.array([f[0] for f in found], pa.string()),
                                              pa.array([f[1] for f in found], pa.float64())], ["row", "lang_pred", "score"])

    kind = docs.select(row).schema["row"].dataType.simpleString()
    return (docs.select(row, "text").mapInArrow(run, f"row {kind}, lang_pred string, score double")
            .select("row.*", "lang_pred", "score"))


def fold(key: str, folds: int) -> Column:
    """Fold of a row by the checksum of its key written as text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % folds


def label_languages(docs: DataFrame, held_out: int = 2, folds: int = 4) -> DataFrame:
    """Predicted language of every document, learned from the documents outside the held-out fold.

    Each row gets a prediction, repeated ones too.  Languages that score the same give the first
    by name.  Without rows to learn from every text is ``und``.
    """
    docs = docs.select("doc_id", "text", "lang", (fold("doc_id", folds) == held_out).alias("held_out"))
    return predict_languages(docs, train(docs.where(~F.col("held_out"))), ["doc_id", "held_out"])
