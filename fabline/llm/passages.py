"""Removes passages that stand more than once in a corpus, found by suffix automata.

A passage is repeated when a run of ``window`` words starts at two places or more.  One
automaton over the whole corpus would fit no machine, and meeting every document with
every part of it would take time that grows with the square of the corpus.  So the
reference is cut into shards that hold all that can match:

* Each run of ``window`` words has an anchor, the least hash of the shorter phrases in it.
  Equal runs have equal anchors.  Neighbouring runs with one anchor form a stretch, which
  holds no run twice.
* Stretches whose anchor stands nowhere else are left alone.  The others are dealt to
  shards by their anchor, equal ones once with the number of their places.
* Each shard builds a suffix automaton of its stretches, which counts the places of every
  sequence in it, and streams them through: where the longest match reaches ``window``
  words that stand at two places or more, the run is a repeated one.

An anchor with more different stretches than a shard holds, such as one in a passage
that very many documents quote, is dealt further: its runs are counted by their hashes.
Words, phrases and documents are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fabline.llm.near_duplicates import SPACE, mixed, series
from fabline.llm.texts import arrow_texts, text_groups
from fabline.session import materialize

#: Runs of a stretch at most: one bit each in a long.  Phrases are long enough for that.
RUNS = 64
#: Words of the different stretches that share an automaton.
SHARD_WORDS = 60_000
#: Tasks that share the stretches of an anchor with more than this part of all of them; there are no more such anchors than that.
SALTS = 32
HOT = 1000
#: An odd number whose powers place words in a stretch's hash, and its inverse modulo 2 ** 64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def word_hashes(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For neighbouring texts together: hashes of their words, unchanged, and where each text's words end."""
    for group in text_groups(texts):
        raw = [t.encode() for t in group]
        data = np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)
        solid = ~SPACE[data]
        edge = np.diff(solid.astype(np.int8), prepend=0)
        begins = np.flatnonzero(edge == 1)
        sizes = np.flatnonzero(edge == -1) - begins
        words = np.zeros(0, np.uint64)
        if len(begins):
            at = np.cumsum(sizes) - sizes
            place = np.arange(int(sizes.sum())) - np.repeat(at, sizes)
            words = mixed(np.add.reduceat((data[solid] + np.uint64(1)) * series(int(sizes.max()), 2)[place], at))
        yield words, np.searchsorted(begins, np.cumsum([len(r) + 1 for r in raw]))


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each place on."""
    sums = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for k, factor in enumerate(series(n, 21)):
        sums += words[k:k + len(sums)] * factor
    return mixed(sums)


def least_of(x: np.ndarray, n: int) -> np.ndarray:
    """Least of the ``n`` values from each place on."""
    width = 1
    while 2 * width <= n:
        x, width = np.minimum(x[:-width], x[width:]), 2 * width
    return np.minimum(x[:len(x) - (n - width)], x[n - width:]) if n > width else x


def stretches(words: np.ndarray, ends: np.ndarray, window: int, phrase: int) -> tuple[np.ndarray, ...]:
    """First word, number of runs, anchor and hash of each stretch; ``ends`` are those of the texts."""
    if len(words) < window:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64))
    phrases = run_hashes(words, phrase)
    anchors = least_of(phrases, window - phrase + 1)
    text = np.searchsorted(ends, np.arange(len(anchors)), "right")
    inside = np.arange(len(anchors)) + window <= ends[text]
    new = np.ones(len(anchors), bool)                    # also where the same phrase follows again at a later place
    new[1:] = (anchors[1:] != anchors[:-1]) | (phrases[:len(anchors) - 1] == anchors[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    runs = np.add.reduceat(inside.astype(np.int64), first)
    first, runs = first[runs > 0], runs[runs > 0]
    powers = lambda base: np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(len(words), base, np.uint64)]))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers(BASE)[:-1])])
    return first, runs, anchors[first], mixed((sums[first + runs + window - 1] - sums[first]) * powers(INVERSE)[first])


class SuffixAutomaton:
    """All sequences within some word lists, with the number of places of each.

    A state stands for sequences that end at the same places; ``length`` is that of its
    longest one, ``link`` the state of the longest suffix that ends at more places.
    """

    def __init__(self):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.places = [-1], [0], [0]

    def _state(self, length: int, follow: dict[int, int], link: int) -> int:
        self.next.append(follow)
        self.length.append(length)
        self.link.append(link)
        self.places.append(0)
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """State after ``word`` whose longest sequence is just one word longer than that of ``state``."""
        old = self.next[state][word]
        if self.length[old] == self.length[state] + 1:
            return old
        new = self._state(self.length[state] + 1, dict(self.next[old]), self.link[old])
        self.link[old] = new
        while state >= 0 and self.next[state].get(word) == old:
            self.next[state][word] = new
            state = self.link[state]
        return new

    def add(self, words: list[int], places: int) -> None:
        """Adds a list that stands at ``places`` places."""
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._split(last, word)
            else:
                new, state = self._state(self.length[last] + 1, {}, 0), last
                while state >= 0 and word not in self.next[state]:
                    self.next[state][word] = new
                    state = self.link[state]
                if state >= 0:
                    self.link[new] = self._split(state, word)
                last = new
            self.places[last] += places

    def close(self) -> None:
        """Adds up places: where a sequence ends, its suffixes end too."""
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            self.places[self.link[state]] += self.places[state]

    def repeated(self, words: list[int], window: int) -> int:
        """Bit i is set when the ``window`` words from place i on stand at two places or more."""
        following, link, length, places = self.next, self.link, self.length, self.places
        state = matched = found = 0
        for at, word in enumerate(words, 1 - window):
            while state and word not in following[state]:
                state = link[state]
                matched = length[state]
            if word in following[state]:
                state = following[state][word]
                matched += 1
            if matched >= window:
                while length[link[state]] >= window:
                    state = link[state]
                    matched = length[state]
                if places[state] > 1:
                    found |= 1 << at
        return found


class Spread:
    """Deals rows by anchor, those of very common anchors over several tasks; ``anchors`` has key and n."""

    def __init__(self, anchors: DataFrame):
        total = anchors.agg(F.sum("n")).first()[0] or 0
        self.hot = F.col("key").isin([r.key for r in anchors.where(F.col("n") > total / HOT).select("key").collect()])

    def rows(self, rows: DataFrame, by: str) -> DataFrame:
        """Adds a salt, a hash of ``by`` where the anchor is common."""
        return rows.withColumn("salt", F.when(self.hot, F.pmod(F.xxhash64(by), F.lit(SALTS))).otherwise(0))

    def everywhere(self, rows: DataFrame) -> DataFrame:
        """Repeats rows of common anchors for each salt, so that they meet all rows of the anchor."""
        every = F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))
        return rows.withColumn("salt", F.explode(F.when(self.hot, every).otherwise(F.array(F.lit(0).cast("long")))))


def repeated_runs(docs: DataFrame, pieces: DataFrame, anchors: DataFrame, spread: Spread, window: int) -> DataFrame:
    """key, digest, found: which runs of each stretch in question are repeated, as bits.

    ``docs`` has doc, doc_id and text; ``pieces`` all stretches; ``anchors`` those that stand at several places.
    """
    common = spread.rows(pieces, "doc").join(spread.everywhere(anchors.select("key")).hint("merge"), ["key", "salt"], "left_semi")
    classes = materialize(common.groupBy("key", "digest").agg(
        F.count("*").alias("places"), F.min(F.struct("doc", "start", "runs")).alias("at")), "stretches")
    size = F.col("at.runs") + window - 1
    total = classes.agg(F.sum(size)).first()[0] or 0
    groups = spread.everywhere(classes.groupBy("key").agg(F.sum(size).alias("words")))
    shard = F.when(F.col("words") <= SHARD_WORDS, F.pmod(F.xxhash64("key"), F.lit(total // SHARD_WORDS + 1)))
    hosts = (spread.rows(classes, "digest").join(groups, ["key", "salt"]).groupBy(F.col("at.doc").alias("doc"))
             .agg(F.collect_list(F.struct("at.start", "at.runs", "key", "digest", "places", shard.alias("shard"))).alias("wanted")))
    row = "key long, digest long, places long, shard long"

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The words of each stretch; of one without a shard, the hashes of its runs."""
        for rows, texts in arrow_texts(batches, 200):
            wanted, at = rows.field(0), 0
            for words, ends in word_hashes(texts):
                found, begin = [], 0
                for end in ends:
                    own = words[begin:end].view(np.int64)
                    hashes = None
                    for w in wanted[at].as_py():
                        part = slice(w["start"], w["start"] + w["runs"] + window - 1)
                        found.append((w["key"], w["digest"], w["places"], w["shard"], own[part] if w["shard"] is not None else
                                      run_hashes(own[part].view(np.uint64), window).view(np.int64)))
                    at, begin = at + 1, end
                columns = list(zip(*found)) or [()] * 5
                yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.list_(pa.int64()))],
                                                 ["key", "digest", "places", "shard", "words"])

    def match(table: pa.Table) -> pa.Table:
        words, places = table["words"].to_pylist(), table["places"].to_pylist()
        automaton = SuffixAutomaton()
        for w, n in zip(words, places):
            automaton.add(w, n)
        automaton.close()
        found = np.array([automaton.repeated(w, window) for w in words], np.uint64)
        return pa.table({"key": table["key"], "digest": table["digest"], "found": found.view(np.int64)})

    # With all columns of ``docs``, the shuffle of texts serves the removal too.
    fetched = (docs.join(hosts.hint("merge"), "doc").select(F.struct("wanted", "doc_id").alias("row"), "text")
               .mapInArrow(fetch, f"{row}, words array<long>"))
    matched = fetched.where("shard is not null").groupBy("shard").applyInArrow(match, "key long, digest long, found long")
    runs = fetched.where("shard is null").select("key", "digest", "places", F.posexplode("words").alias("i", "run"))
    often = runs.groupBy("run").agg(F.sum("places").alias("n")).where("n > 1").select("run")
    counted = (runs.join(often, "run", "left_semi").groupBy("key", "digest")
               .agg(F.expr("bit_or(shiftleft(1L, i))").alias("found")))
    return matched.unionByName(counted)


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Documents without the passages that stand more than once: doc_id, n_words, n_removed, text.

    Every word goes that is covered by ``window`` words in a row which also start anywhere
    else, in the same document too; all copies go, the first included.  What is left is
    joined by single spaces.  Null and empty texts, and those shorter than the window, lose
    nothing; a repeated row counts as a further place; other columns are not read.
    """
    phrase = max(1, window // 4, window - RUNS + 1)
    texts = docs.select(F.xxhash64("doc_id", "text").alias("doc"), "doc_id", "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, part in arrow_texts(batches):
            at = 0
            for words, ends in word_hashes(part):
                first, runs, anchors, digests = stretches(words, ends, window, phrase)
                text = np.searchsorted(ends, first, "right")
                start = first - np.concatenate([[0], ends])[text]
                yield pa.RecordBatch.from_arrays([
                    keys.take(pa.array(text + at)), pa.array(start.astype(np.int32)), pa.array(runs.astype(np.int32)),
                    pa.array(anchors.view(np.int64)), pa.array(digests.view(np.int64))], ["doc", "start", "runs", "key", "digest"])
                at += len(ends)

    # Cut again for each use: the texts take less room than all of their stretches.
    pieces = texts.select("doc", "text").mapInArrow(cut, "doc long, start int, runs int, key long, digest long")
    anchors = materialize(pieces.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "anchors")
    spread = Spread(anchors)

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, part in arrow_texts(batches, 200):
            left, sizes, gone = [], [], []
            for (doc_id, found), text in zip(zip(*rows.flatten()), part):
                words = text.encode().split()            # at ASCII white space
                covered = np.zeros(len(words) + 1, np.int64)
                for piece in found.as_py() or []:
                    starts = piece["start"] + np.flatnonzero(np.uint64(piece["found"] % (1 << 64)) >> np.arange(RUNS, dtype=np.uint64) & np.uint64(1))
                    np.add.at(covered, starts, 1)
                    np.add.at(covered, starts + window, -1)
                keep = np.cumsum(covered)[:-1] == 0
                sizes.append(len(words))
                gone.append(len(words) - int(keep.sum()))
                left.append(b" ".join([w for w, k in zip(words, keep.tolist()) if k] if gone[-1] else words).decode())
            yield pa.RecordBatch.from_arrays([rows.field(0), pa.array(sizes, pa.int64()), pa.array(gone, pa.int64()), pa.array(left, pa.string())],
                                             ["doc_id", "n_words", "n_removed", "text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    runs = spread.everywhere(repeated_runs(texts, pieces, anchors, spread, window).where("found <> 0"))
    found = (spread.rows(pieces, "doc").join(runs, ["key", "salt", "digest"])
             .groupBy("doc").agg(F.collect_list(F.struct("start", "found")).alias("found")))
    return (texts.join(found.hint("merge"), "doc", "left").select(F.struct("doc_id", "found").alias("row"), "text")
            .mapInArrow(drop, f"doc_id {kind}, n_words long, n_removed long, text string"))
