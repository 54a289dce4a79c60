"""Groups spelling variants of one word by searching the neighbourhood of every word.

Two words are near when one inserted, deleted or replaced letter turns one into the
other.  Comparing all words is out of the question, so each word's edits are made and
looked up:

* The vocabulary goes into blocked Bloom filters, one shard for each word length.  All
  of them together have a fixed largest size, so they can be broadcast.
* Each word makes its edits as 64-bit keys, never as strings.  An insertion is found as
  a deletion from the longer word, and a replacement only from the word with the later
  letter, so each pair of words is looked up once.
* Only edits that pass the filter are shuffled.  A join with the vocabulary by key and a
  comparison of both words remove what the filter let through wrongly.

A filter that is too small for its vocabulary lets more edits through; the result stays
the same.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fabline.llm.near_duplicates import mixed, series
from fabline.llm.texts import arrow_texts
from fabline.session import materialize

#: All letters that words hold after A-Z became small.
LETTERS = [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]
#: Largest size of all filters together, and the bits that they give a word up to there.
FILTER_BYTES = 128 << 20
WORD_BITS = 16
#: Words of this length and longer share a shard.
LONGEST_SHARD = 32
#: A block has eight 32-bit numbers; a word sets one bit in each, picked by these factors.
FACTORS = [0x47B6137B, 0x44974D91, 0x0824AD5B, 0x22B7289D, 0x705495C7, 0x2DF1424B, 0x1EFC4947, 0x5C6BFB31]
LOW = 0xFFFFFFFF
#: Words that a task counts before it hands them on.
COUNTED = 300_000


def word_counts(docs: DataFrame, min_length: int = 5) -> DataFrame:
    """word, n: runs of letters with at least ``min_length`` of them, A-Z in small letters, over all whole texts."""
    runs = re.compile("[a-zÀ-ÿ]{%d,}" % min_length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        out = lambda: pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
        for _, texts in arrow_texts(batches):
            for text in texts:
                text = text.encode().lower().decode()            # bytes: only A-Z change
                counts.update(runs.findall(text) if len(text) < 1_000_000 else (m.group() for m in runs.finditer(text)))
                if len(counts) > COUNTED:
                    yield out()
                    counts.clear()
        yield out()

    return (docs.select(F.lit(0).alias("key"), "text").mapInArrow(run, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


class Shards:
    """Where the blocks of each word length lie within the filters."""

    def __init__(self, words: dict[int, int]):
        room = min(1.0, FILTER_BYTES * 8 / max(1, WORD_BITS * sum(words.values())))
        self.blocks = np.zeros(LONGEST_SHARD + 1, np.uint64)
        for length, n in words.items():
            self.blocks[length] = max(1, int(n * WORD_BITS * room) >> 8)
        self.first = np.cumsum(self.blocks) - self.blocks

    def slots(self, keys: np.ndarray, length: int) -> np.ndarray:
        """Block of each key of a word of ``length``."""
        shard = min(length, LONGEST_SHARD)
        return self.first[shard] + ((keys >> np.uint64(32)) * self.blocks[shard] >> np.uint64(32))


def by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of the words of one length and their letters as a matrix, about a million letters at a time."""
    sizes = np.array([len(w) for w in words])
    for size in np.unique(sizes).tolist():
        own = np.flatnonzero(sizes == size)
        step = max(1, 1_000_000 // size)
        for at in range(0, len(own), step):
            part = own[at:at + step]
            letters = np.frombuffer("".join([words[i] for i in part]).encode("utf-32-le"), np.uint32)
            yield part, letters.reshape(len(part), size).astype(np.uint64)


def sums(letters: np.ndarray) -> np.ndarray:
    """A number for each word that an edit changes by a plain sum; ``mixed`` makes it a key."""
    return (letters * series(letters.shape[1], 11)).sum(1)


def edits(letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """(row, key, length) of each edit that takes a letter away or puts an earlier one in its place, once each."""
    size = letters.shape[1]
    factors, whole = series(size, 11), sums(letters)
    for letter in LETTERS:
        row, at = np.nonzero(letters > letter)
        if len(row):
            yield row, mixed(whole[row] - (letters[row, at] - np.uint64(letter)) * factors[at]), size
    moved = np.zeros_like(letters)                               # what letters behind the gap add one place earlier
    moved[:, :-1] = letters[:, 1:] * factors[:-1]
    behind = moved[:, ::-1].cumsum(1)[:, ::-1]
    own = letters * factors
    before = own.cumsum(1) - own
    first = np.ones(letters.shape, bool)                         # of equal neighbours only one is taken away
    first[:, 1:] = letters[:, 1:] != letters[:, :-1]
    row, at = np.nonzero(first)
    yield row, mixed(before[row, at] + behind[row, at]), size - 1


def passing(filters: np.ndarray, slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Numbers of the keys whose bits are all set; most drop out at the first ones."""
    left = np.arange(len(keys))
    for word, factor in enumerate(FACTORS):
        bit = ((keys[left] & np.uint64(LOW)) * np.uint64(factor) & np.uint64(LOW)) >> np.uint64(27)
        left = left[(filters[slots[left].astype(np.int64), word] >> bit.astype(np.uint32)) & np.uint32(1) == 1]
    return left


def near_pairs(words: DataFrame) -> DataFrame:
    """Pairs of near words, each once: a, b.  ``words`` is a stored table of id, word and n."""
    spark = words.sparkSession
    shard = F.least(F.length("word"), F.lit(LONGEST_SHARD))
    shards = Shards({r[0]: r[1] for r in words.groupBy(shard).count().collect()})

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for part, letters in by_length(batch.column(1).to_pylist()):
                key = mixed(sums(letters))
                yield pa.RecordBatch.from_arrays([pa.array(ids[part]), pa.array(key.view(np.int64)),
                                                  pa.array(shards.slots(key, letters.shape[1]).astype(np.int64))], ["b", "key", "slot"])

    keyed = materialize(words.select("id", "word").mapInArrow(keys, "b long, key long, slot long"), "word-keys")
    bits = [F.expr(f"bit_or(shiftleft(1L, int(shiftright((key & {LOW}) * {f} & {LOW}, 27))))").alias(f"w{i}") for i, f in enumerate(FACTORS)]
    blocks = keyed.groupBy("slot").agg(*bits).toArrow()          # as many rows as the filters have blocks at most
    filters = np.zeros((max(1, int(shards.blocks.sum())), len(FACTORS)), np.uint32)
    filters[blocks["slot"].to_numpy()] = np.stack([blocks[f"w{i}"].to_numpy() for i in range(len(FACTORS))], 1)
    shared = spark.sparkContext.broadcast(filters)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for part, letters in by_length(batch.column(1).to_pylist()):
                for row, key, size in edits(letters):
                    if shards.blocks[min(size, LONGEST_SHARD)]:
                        hit = passing(shared.value, shards.slots(key, size), key)
                        yield pa.RecordBatch.from_arrays([pa.array(ids[part][row[hit]]), pa.array(key[hit].view(np.int64))], ["a", "key"])

    found = words.select("id", "word").mapInArrow(probe, "a long, key long").join(keyed.select("key", "b"), "key")
    return found.select("a", "b")


def spelling_variants(docs: DataFrame, min_length: int = 5, min_count: int = 3, ratio: float = 2) -> DataFrame:
    """Every word with its more usual spelling: word, form, root, n, n_near, form_n.

    Words are runs of letters with at least ``min_length`` of them that occur at least
    ``min_count`` times; A-Z count as small letters.  ``form`` is the near word that occurs
    most (ties: the first by code points), if it occurs at least ``ratio`` times as often,
    else null; ``root`` is where forms lead in the end.  ``n_near`` counts all near words.
    Null and empty texts hold no words, repeated rows count again, columns other than
    ``text`` are not read, and an empty table gives an empty result.
    """
    words = materialize(word_counts(docs, min_length).where(F.col("n") >= min_count)
                        .withColumn("id", F.monotonically_increasing_id()), "vocabulary")
    side = lambda s: words.select(F.col("id").alias(s), F.col("word").alias(f"word_{s}"), F.col("n").alias(f"n_{s}"))
    pairs = (near_pairs(words).join(side("a"), "a").join(side("b"), "b").where(F.levenshtein("word_a", "word_b", 1) == 1))
    both = pairs.select(F.explode(F.array(
        F.struct(F.col("a").alias("id"), F.struct((-F.col("n_b")).alias("rare"), F.col("word_b").alias("word")).alias("near")),
        F.struct(F.col("b").alias("id"), F.struct((-F.col("n_a")).alias("rare"), F.col("word_a").alias("word")).alias("near")))).alias("x"))
    best = both.groupBy("x.id").agg(F.count("*").alias("n_near"), F.min("x.near").alias("best"))
    usual = -F.col("best.rare") >= ratio * F.col("n")
    formed = materialize(words.join(best, "id", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.word")).alias("form"), F.when(usual, -F.col("best.rare")).alias("form_n")), "word-forms")
    return formed.join(roots(formed), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def roots(formed: DataFrame) -> DataFrame:
    """word, root of all words with a form.  Each round doubles how far a word has followed its forms."""
    now = materialize(formed.where("form is not null").select("word", F.col("form").alias("root")), "word-roots")
    while True:
        ahead = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = materialize(now.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                  F.col("next").isNotNull().alias("moved")), "word-roots")
        now = step.select("word", "root")
        if step.where("moved").isEmpty():
            return now
