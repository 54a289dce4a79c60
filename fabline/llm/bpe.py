"""Byte-level BPE encoding and decoding of whole texts.

Texts are cut into the slices that the byte-level split pattern defines, and
each slice is encoded separately by its vocabulary's merge ranks:

1. The texts of a batch become one array of code points.  Each code point is
   mapped to a class (letter, number, white space, other) and, from its class
   and its next two neighbours, to one of a few symbols.
2. A small automaton over these symbols says where slices begin.  Every symbol
   is a function from state to state, and composing functions is associative,
   so blocks of the array are composed side by side, the block functions are
   scanned, and the states inside all blocks are then filled in together.
3. Slices are looked up in a cache; pair merging runs only for unseen ones.

``slice_starts`` are kept by :func:`encode_documents`, so any slice of the ids
can be decoded back to its place in the text.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fabline.llm.texts import arrow_texts, text_groups

#: Symbols of the automaton; +8 marks the first code point of a text.
LETTER, NUMBER, OTHER, BLANK, GLUE, LONE, QUOTE1, QUOTE2 = range(8)
#: States: nothing open, an open run of a symbol, or letters of a contraction still to come.
CLOSED, IN_LETTERS, IN_NUMBERS, IN_OTHER, IN_BLANKS, GLUED, ONE_MORE, TWO_MORE = range(8)
BLOCK = 128
#: Slices kept per worker process; the cache starts anew beyond it (a memory bound, results are equal).
CACHE_SLICES = 1_000_000


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """Next state and "a slice begins here" for each (symbol, state)."""
    step = np.zeros((16, 8), np.uint8)
    begins = np.ones((16, 8), bool)
    into = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHER, BLANK: IN_BLANKS,
            GLUE: GLUED, LONE: CLOSED, QUOTE1: ONE_MORE, QUOTE2: TWO_MORE}
    for symbol, state in into.items():
        step[symbol] = state
        step[symbol + 8] = state
        if symbol in (LETTER, NUMBER, OTHER, BLANK):
            begins[symbol, state] = False
        if symbol in (LETTER, NUMBER, OTHER):
            begins[symbol, GLUED] = False
    for quote in (QUOTE1, QUOTE2):      # inside a run of other signs a quote is one of them
        for state in (IN_OTHER, GLUED):
            step[quote, state], begins[quote, state] = IN_OTHER, False
    step[LETTER, ONE_MORE], begins[LETTER, ONE_MORE] = CLOSED, False
    step[LETTER, TWO_MORE], begins[LETTER, TWO_MORE] = ONE_MORE, False
    return step.ravel().astype(np.int64), begins.ravel()


STEP, BEGINS = _automaton()
_classes: np.ndarray | None = None


def code_point_classes() -> np.ndarray:
    """Class of every code point: LETTER, NUMBER, OTHER, or BLANK (white space)."""
    global _classes
    if _classes is None:
        table = np.full(0x110000, OTHER, np.uint8)
        every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
        for kind, property_ in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
            for run in regex.findall(property_, every):
                table[[ord(c) for c in run]] = kind
        for first, last in ((9, 13), (32, 32), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680), (0x2000, 0x200A),
                            (0x2028, 0x2029), (0x202F, 0x202F), (0x205F, 0x205F), (0x3000, 0x3000)):
            table[first:last + 1] = BLANK
        _classes = table
    return _classes


def _symbols(points: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Symbol of each code point from its class and the next two code points of the same text."""
    kind = code_point_classes()[points]
    after = np.zeros(len(points), np.uint32)         # the next code point, 0 beyond the text
    after[:-1] = points[1:]
    after[firsts[firsts > 0] - 1] = 0
    spaced = np.ones(len(points), bool)              # white space or the text's end follows
    spaced[:-1] = kind[1:] == BLANK
    spaced[firsts[firsts > 0] - 1] = True
    last_blank = (kind == BLANK) & ~spaced
    out = np.where(last_blank, np.where(points == 32, GLUE, LONE), kind).astype(np.uint8)
    quotes = np.flatnonzero(points == 39)
    if len(quotes):
        x = after[quotes]
        y = after[np.minimum(quotes + 1, len(points) - 1)] * (x > 0)
        out[quotes[np.isin(x, [ord(c) for c in "stmd"])]] = QUOTE1
        out[quotes[((y == ord("e")) & ((x == ord("r")) | (x == ord("v")))) | ((x == ord("l")) & (y == ord("l")))]] = QUOTE2
    out[firsts] += 8
    return out


def _compose(rows: np.ndarray) -> np.ndarray:
    """Function of each block over the given symbols: (blocks, state before) -> state after."""
    function = np.tile(np.arange(8, dtype=np.int64), (rows.shape[1], 1))
    for row in rows:
        function = STEP[row[:, None] + function]
    return function


def _states_before(rows: np.ndarray) -> np.ndarray:
    """State in which each block begins."""
    function = _compose(rows[-8:])
    if (function != function[:, :1]).any():          # the last symbols alone nearly always settle the state
        function, reach = _compose(rows), 1
        while reach < len(function):                 # inclusive scan by doubling
            joined = np.take_along_axis(function[reach:], function[:-reach], 1)
            function, reach = np.concatenate([function[:reach], joined]), 2 * reach
    return np.concatenate([[CLOSED], function[:-1, CLOSED]]).astype(np.int64)


def slice_starts(points: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Positions where slices begin in an array of code points; texts begin at ``firsts``."""
    n = len(points)
    if not n:
        return np.zeros(0, np.int64)
    blocks = -(-n // BLOCK)
    rows = np.zeros(blocks * BLOCK, np.int64)
    rows[:n] = _symbols(points, firsts)
    rows = np.ascontiguousarray((rows * 8).reshape(blocks, BLOCK).T)
    state = _states_before(rows)
    begins = np.empty((BLOCK, blocks), bool)
    for j, row in enumerate(rows):
        at = row + state
        begins[j] = BEGINS.take(at)
        state = STEP.take(at)
    return np.flatnonzero(begins.T.ravel()[:n])


def merge_pairs(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one slice: the pair with the lowest rank merges first, the leftmost among equals.

    Parts know where they end and where the one before begins, and pairs wait in a heap,
    so time grows in proportion to the slice but for a logarithm.
    """
    if word in ranks:
        return [ranks[word]]
    n, rank = len(word), ranks.get
    end, before = list(range(1, n + 1)), list(range(-1, n))
    pair = [rank(word[i:i + 2]) for i in range(n - 1)] + [None]
    heap = [(r, i) for i, r in enumerate(pair) if r is not None]
    heapify(heap)
    while heap:
        low, i = heappop(heap)
        if pair[i] != low:
            continue                                 # one of the two has merged since
        after = end[i]
        stop = end[i] = end[after]
        pair[after] = pair[i] = None
        before[stop] = i
        if stop < n and (r := rank(word[i:end[stop]])) is not None:
            pair[i] = r
            heappush(heap, (r, i))
        if i:
            j = before[i]
            pair[j] = r = rank(word[j:stop])
            if r is not None:
                heappush(heap, (r, j))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[word[i:end[i]]])
        i = end[i]
    return ids


class SliceCache(dict):
    """Ids of a slice as little-endian 32-bit integers, merged at first sight."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, text: str) -> bytes:
        if len(self) >= CACHE_SLICES:
            self.clear()
        ids = self.encode(text)
        ids = struct.pack(f"<{len(ids)}I", *ids)
        if len(text) < 64:
            self[text] = ids
        return ids


class Encoder:
    """Encodes lists of texts; ``encode`` gives the ids of one slice."""

    def __init__(self, encode):
        self.cache = SliceCache(encode)

    def __call__(self, texts: list[str]) -> Iterator[tuple[list[bytes], np.ndarray]]:
        """For each text, the ids of its slices and the code points at which these begin."""
        for group in text_groups(texts):
            whole = "".join(group)
            ends = np.cumsum([len(t) for t in group])
            begins = ends - [len(t) for t in group]
            points = np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), np.uint32)
            starts = slice_starts(points, np.unique(begins[begins < ends]))
            cache = self.cache
            for text, first, last, at in zip(group, np.searchsorted(starts, begins), np.searchsorted(starts, ends), begins):
                places = starts[first:last] - at
                edges = places.tolist()
                yield [cache[text[a:b]] for a, b in zip(edges, edges[1:] + [len(text)])], places


def read_ranks(path: str) -> dict[bytes, int]:
    """Vocabulary of a rank file: a line holds a token in base 64 and its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Decoder:
    """Bytes of ids, from one joined table of all tokens' bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token

    def __call__(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def ship_file(df: DataFrame, path: str) -> str:
    """Send a small local file to every executor; returns the name to open it by there."""
    df.sparkSession.sparkContext.addFile(path)
    return path.rstrip("/").rsplit("/", 1)[-1]


def encode_documents(docs: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text",
                     offsets: bool = False, decoded: bool = False) -> DataFrame:
    """Ids of every whole text: ``key``, ``ids`` (little-endian 32-bit integers).

    ``offsets`` adds ``slice_starts`` (code points at which the slices begin) and
    ``slice_tokens`` (ids of each slice); ``decoded`` adds the bytes that the ids
    decode to.  A null text counts as empty and gets no ids.  Other columns are
    ignored; repeated rows are encoded each.
    """
    name = ship_file(docs, ranks_path)
    fields = "key {0}, ids binary".format(docs.schema[key].dataType.simpleString())
    fields += ", slice_starts array<int>, slice_tokens array<int>" if offsets else ""
    fields += ", decoded binary" if decoded else ""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = read_ranks(SparkFiles.get(name))
        encode, decode = Encoder(lambda t: merge_pairs(t.encode("utf-8", "replace"), ranks)), Decoder(ranks)
        for keys, texts in arrow_texts(batches):
            ids, starts, tokens = [], [], []
            for parts, at in encode(texts):
                ids.append(b"".join(parts))
                if offsets:
                    starts.append(at.astype(np.int32))
                    tokens.append([len(p) // 4 for p in parts])
            out = {"key": keys, "ids": pa.array(ids, pa.binary())}
            if offsets:
                out |= {"slice_starts": pa.array(starts, pa.list_(pa.int32())),
                        "slice_tokens": pa.array(tokens, pa.list_(pa.int32()))}
            if decoded:
                out["decoded"] = pa.array(map(decode, ids), pa.binary())
            yield pa.RecordBatch.from_pydict(out)

    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(run, fields).withColumnRenamed("key", key)


def decode_documents(encoded: DataFrame, ranks_path: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """Bytes of every row's ids: ``key``, ``decoded``; null ids decode to nothing."""
    name = ship_file(encoded, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = Decoder(read_ranks(SparkFiles.get(name)))
        for batch in batches:
            out = pa.array((decode(x or b"") for x in batch.column(1).to_pylist()), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), out], ["key", "decoded"])

    fields = "key {0}, decoded binary".format(encoded.schema[key].dataType.simpleString())
    return encoded.select(F.col(key).alias("key"), ids).mapInArrow(run, fields).withColumnRenamed("key", key)


def round_trip_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per document: number of ids, digest of the ids, digest of the bytes they decode to."""
    both = encode_documents(docs, ranks_path, decoded=True)
    return both.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
