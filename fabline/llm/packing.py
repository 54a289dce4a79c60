"""Best-fit packing of tokenised documents into training sequences.

Documents become runs of ids; those longer than a sequence are cut, the rest
stay whole.  Packing is a grouping genetic algorithm:

* A solution says which sequence holds which document.  The first one is a
  best-fit decreasing packing, others start from slightly shuffled orders.
* Crossover injects whole well-filled sequences of one parent, then those of
  the other parent that hold none of the same documents, and puts the
  displaced documents back by best fit.
* Documents are dealt into blocks of bounded size.  Several islands evolve
  each block apart from each other; between epochs the best solution of every
  island moves to the next island.
* Sequences that a block leaves partly empty meet those of other blocks in
  further rounds, so what stays empty does not grow with the number of blocks.

Islands are table rows with the lengths of their block, so evolution is a map
over rows and migration a join on (block, island).  All randomness is seeded
by block, island and epoch: a task that runs again gives the same answer.
"""

from __future__ import annotations

import json
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fabline.llm.bpe import Encoder, ship_file
from fabline.llm.texts import arrow_texts
from fabline.session import materialize

#: Documents of a block; a block is one task's work.
BLOCK_PIECES = 8000
ISLANDS = 2
EPOCHS = 2
GENERATIONS = 6
POPULATION = 4
#: Share of a sequence from which on it counts as well filled.
WELL_FILLED = 0.98


def byte_symbols() -> dict[str, int]:
    """How byte-level vocabularies write bytes: printable ones as themselves, others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def slice_encoder(tokenizer):
    """Function from one slice of text to its ids by ``tokenizer``, a byte-level BPE.

    Where ids ascend in the order of merges, as in most vocabularies, they are also
    ranks, and the faster merging of tiktoken gives the same ids.
    """
    model = json.loads(tokenizer.to_str())["model"]
    vocabulary, merges = model["vocab"], model["merges"]
    merged = [vocabulary["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in merges]
    if merged != sorted(set(merged)):
        return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    symbols = byte_symbols()
    ranks = {bytes(symbols[c] for c in token): i for token, i in vocabulary.items() if set(token) <= symbols.keys()}
    return tiktoken.Encoding("slices", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def text_encoder(path: str):
    """Function from texts to the ids that the tokenizer file gives them, as little-endian 32-bit integers."""
    tokenizer = Tokenizer.from_file(path)
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    encode = Encoder(slice_encoder(tokenizer))

    def run(texts: list[str]) -> Iterator[bytes]:
        for text, (parts, _) in zip(texts, encode(texts)):
            if any(s in text for s in special):      # these strings are single ids wherever they stand
                yield np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
            else:
                yield b"".join(parts)

    return run


def cut_documents(docs: DataFrame, tokenizer_path: str, length: int, end_id: int) -> DataFrame:
    """One row per piece: doc_id, piece, start, length and the checksum of its ids.

    A document's ids end with ``end_id``.  Documents over ``length`` ids are cut
    so that only the first piece can be shorter.  A null or empty text is the end
    id alone.
    """
    name = ship_file(docs, tokenizer_path)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(SparkFiles.get(name))
        for keys, texts in arrow_texts(batches):
            row, piece, start, size, crc = [], [], [], [], []
            for i, ids in enumerate(encode(texts)):
                ids += end
                n = len(ids) // 4
                cuts = [0, *range(n % length or length, n + 1, length)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    row.append(i)
                    piece.append(k)
                    start.append(a)
                    size.append(b - a)
                    crc.append(zlib.crc32(ids[4 * a:4 * b]))
            yield pa.RecordBatch.from_arrays(
                [keys.take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(size, pa.int64()), pa.array(crc, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit(sizes: list[int], items: list[int], places: list[int], free: list[int], capacity: int) -> None:
    """Put each item into the fullest sequence that still has room, else into a new one."""
    rooms: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_ = 0                                        # bit r: some sequence has room r
    for k, room in enumerate(free):
        if room > 0:
            rooms[room].append(k)
            open_ |= 1 << room
    for i in items:
        size = sizes[i]
        fits = open_ >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            k = rooms[room].pop()
            if not rooms[room]:
                open_ ^= 1 << room
        else:
            room, k = capacity, len(free)
            free.append(capacity)
        places[i] = k
        free[k] = room = room - size
        if room:
            rooms[room].append(k)
            open_ |= 1 << room


def fitness(sizes: np.ndarray, places: np.ndarray, capacity: int) -> tuple[int, float]:
    """Fewer sequences are better; among equals, those filled unevenly, which leave room together."""
    fill = np.bincount(places, sizes) / capacity
    return -len(fill), float((fill ** 2).sum())


def crossover(sizes: np.ndarray, one: np.ndarray, other: np.ndarray, capacity: int, rng) -> np.ndarray:
    """Child of two solutions that keeps whole well-filled sequences of both."""
    fill = np.bincount(one, sizes)
    good = (fill == capacity) | ((fill >= WELL_FILLED * capacity) & (rng.random(len(fill)) < 0.7))
    held = good[one]
    fill = np.bincount(other, sizes)
    clashes = np.bincount(other, held, len(fill)) > 0          # these hold a document twice: dissolved
    good_other = ~clashes & (fill >= WELL_FILLED * capacity)
    held_other = good_other[other]
    places = np.full(len(sizes), -1)
    _, places[held] = np.unique(one[held], return_inverse=True)
    first = int(good.sum())
    _, places[held_other] = np.unique(other[held_other], return_inverse=True)
    places[held_other] += first
    kept = places >= 0
    free = (capacity - np.bincount(places[kept], sizes[kept], first + int(good_other.sum()))).astype(int).tolist()
    displaced = np.flatnonzero(~kept)
    blur = sizes[displaced] * (1 + 0.03 * rng.standard_normal(len(displaced)))
    out = places.tolist()
    best_fit(sizes.tolist(), displaced[np.argsort(-blur, kind="stable")].tolist(), out, free, capacity)
    return np.array(out)


def evolve(sizes: np.ndarray, elites: list[np.ndarray], capacity: int, seed: list[int]) -> np.ndarray:
    """Best solution after some generations that start from ``elites`` and fresh packings."""
    rng = np.random.default_rng(seed)
    least = -(-int(sizes.sum()) // capacity)
    people = list(elites)
    while len(people) < POPULATION:
        blur = sizes * (1 + (0.02 * rng.standard_normal(len(sizes)) if people else 0))
        places, free = [0] * len(sizes), []
        best_fit(sizes.tolist(), np.argsort(-blur, kind="stable").tolist(), places, free, capacity)
        people.append(np.array(places, np.int64))
        if len(free) == least:                       # no packing can be better
            return people[-1]
    people.sort(key=lambda p: fitness(sizes, p, capacity), reverse=True)
    for _ in range(GENERATIONS):
        if len(np.unique(people[0])) == least:
            break
        a, b = rng.choice(len(people), 2, replace=False)
        people.append(crossover(sizes, people[a], people[b], capacity, rng))
        people.sort(key=lambda p: fitness(sizes, p, capacity), reverse=True)
        people.pop()
    return people[0]


def _evolved(islands: DataFrame, capacity: int, epoch: int) -> DataFrame:
    """One epoch on every island; ``elites`` are solutions that it starts from."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block, island, sizes, elites = (c.slice(i, 1).to_pylist()[0] for c in batch.columns)
                sizes = np.array(sizes, np.int64)
                elites = [np.unique(e, return_inverse=True)[1] for e in elites or []]
                best = evolve(sizes, elites, capacity, [block, island, epoch])
                score = fitness(sizes, best, capacity)
                fill = np.bincount(best, sizes)[best].astype(np.int64)
                yield pa.RecordBatch.from_pydict(
                    {"block": pa.array([block], pa.int64()), "island": pa.array([island], pa.int32()),
                     "sizes": pa.array([sizes], pa.list_(pa.int64())), "best": pa.array([best], pa.list_(pa.int64())),
                     "fill": pa.array([fill], pa.list_(pa.int64())),
                     "score": pa.array([score[0] + score[1] / (1 - score[0])], pa.float64())})

    return islands.select("block", "island", "sizes", "elites").mapInArrow(
        run, "block long, island int, sizes array<long>, best array<long>, fill array<long>, score double")


def _packed_blocks(rows: DataFrame, capacity: int, count: int) -> DataFrame:
    """Packs every block of ``rows``: block, row and, unless null, the sequence_id it has so far.

    Returns row, sequence_id and fill, the number of ids in that sequence.
    """
    width = min(count * ISLANDS, 10_000)
    blocks = materialize(rows.groupBy("block").agg(F.collect_list("row").alias("rows"), F.collect_list("sequence_id").alias("now")),
                         "packing-blocks")
    islands = (blocks.select("block", F.col("rows.length").alias("sizes"),
                             F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
                             F.when(F.size("now") > 0, F.array("now")).alias("elites")))
    for epoch in range(EPOCHS):
        evolved = materialize(_evolved(islands.repartition(width, "block", "island"), capacity, epoch), "packing-islands")
        migrants = evolved.select("block", ((F.col("island") + 1) % ISLANDS).alias("island"), F.col("best").alias("migrant"))
        islands = evolved.join(migrants, ["block", "island"]).withColumn("elites", F.array("best", "migrant"))
    best = evolved.groupBy("block").agg(F.max_by(F.struct("best", "fill"), F.struct("score", "island")).alias("b"))
    zipped = F.arrays_zip(F.col("rows").alias("row"), F.col("b.best").alias("place"), F.col("b.fill").alias("fill"))
    return (blocks.join(best, "block").select("block", F.explode(zipped).alias("x"))
            .select("x.row", (F.col("block") * BLOCK_PIECES * 1000 + F.col("x.place")).alias("sequence_id"), "x.fill"))


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    Pieces that fill a sequence get one of their own; the others are packed in
    blocks, and sequences left partly empty in ever fewer blocks, until one block
    holds them or no block is saved.  Rows are told apart by position, so repeated
    rows are packed each.
    """
    pieces = materialize(pieces, "packing-pieces")
    row = F.struct(*pieces.columns)
    full = (pieces.where(F.col("length") == capacity)
            .withColumn("sequence_id", -1 - F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long")))
    short = pieces.where(F.col("length") < capacity)
    count, first = max(1, math.ceil(short.count() / BLOCK_PIECES)), 0
    rows = short.select(F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(count)).alias("block"), row.alias("row"),
                        F.lit(None).cast("long").alias("sequence_id"))
    placed = None
    while True:
        packed = _packed_blocks(rows, capacity, count)
        well = F.col("fill") >= WELL_FILLED * capacity
        again = 0
        if count > 1:
            loose = materialize(packed.where(~well), "packing-loose")
            again = math.ceil(loose.count() / BLOCK_PIECES)
        last = not 0 < again < count
        done = packed if last else packed.where(well)
        placed = done if placed is None else placed.unionByName(done)
        if last:
            break
        first, count = first + count, again          # blocks are numbered on, so sequences keep different ids
        rows = loose.select((F.pmod(F.xxhash64("sequence_id"), F.lit(count)) + first).alias("block"), "row", "sequence_id")
    placed = placed.select("row.*", "sequence_id")
    order = Window.partitionBy("sequence_id").orderBy(F.desc("length"), *[c for c in pieces.columns if c != "length"])
    before = F.sum("length").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return placed.withColumn("offset", F.coalesce(before, F.lit(0)).cast("long")).unionByName(full)


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 1024, end_id: int = 2) -> DataFrame:
    """Whole corpus in as few sequences of at most ``length`` ids as the packing finds.

    Returns one row per piece of a document: doc_id, piece, start, length,
    ids_crc32, sequence_id, offset.  An empty table gives an empty result; other
    columns of ``docs`` are ignored.
    """
    return pack_pieces(cut_documents(docs, tokenizer_path, length, end_id), length)
