"""Near-duplicate documents by MinHash with tensored banding, confirmed on full sets.

Documents are sets of word n-grams.  Plain banding needs new hash functions for
every table.  Here two small collections of bands are computed, and every pair of
a band from one with a band from the other is the key of a table: ``m`` + ``m``
bands serve ``m * m`` tables, so the number of hash functions is about the square
root of what separate tables would need.

Documents that share a key, directly or over others, form a family.  A family's
full sets are then joined exactly, and only links at or above the threshold count:

* Two sets that similar share one of their few rarest n-grams, so only documents
  that do so are compared.  A passage common to many documents is not rare and
  brings none of them together.
* Documents already known to be connected are not compared again.
* Small families share a task.  A family too large for one is cut into blocks, and
  every pair of blocks is a task, so each pair of its documents meets somewhere.

Equal sets are one document until the end.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fabline.llm.graph import Forest, connected_components
from fabline.llm.texts import arrow_texts, text_groups
from fabline.session import materialize

BAND = 3
#: Chance that a pair exactly at the threshold shares no table.
MISS = 1e-4
#: N-grams of a task that joins full sets.
TASK_SHINGLES = 600_000
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint64)
LOWER[65:91] += 32


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit finaliser: each output bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def series(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd 64-bit numbers."""
    return mixed((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def shingle_sets(texts: list[str], n: int) -> Iterator[np.ndarray]:
    """Sorted distinct 64-bit hashes of the word ``n``-grams of each text, A-Z in lower case.

    A text with fewer words is one n-gram of all its words; one without words has none.
    """
    order = series(n, 1)
    for group in text_groups(texts):
        raw = [t.encode("utf-8", "surrogatepass") for t in group]
        data = np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)
        solid = ~SPACE[data]
        edge = np.diff(solid.astype(np.int8), prepend=0)
        begins, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        sizes = ends - begins
        stops = np.cumsum([len(r) + 1 for r in raw])
        if len(begins):
            at = np.cumsum(sizes) - sizes
            place = np.arange(int(sizes.sum())) - np.repeat(at, sizes)
            words = mixed(np.add.reduceat((LOWER[data[solid]] + np.uint64(1)) * series(int(sizes.max()), 2)[place], at))
            grams = np.zeros(len(words), np.uint64)
            for k in range(min(n, len(words))):
                grams[:len(words) - k] += words[k:] * order[k]
            grams = mixed(grams)
        lasts = np.searchsorted(begins, stops)
        for first, last in zip([0, *lasts[:-1]], lasts):
            if last - first >= n:
                yield np.unique(grams[first:last - n + 1])
            elif last > first:
                yield mixed((words[first:last] * order[:last - first]).sum(keepdims=True) + np.uint64(last - first))
            else:
                yield np.zeros(0, np.uint64)


def bands_per_side(threshold: float, miss: float = MISS) -> int:
    """Bands in each of the two collections, so that a pair at the threshold shares one of both but for ``miss``."""
    return max(2, math.ceil(math.log(miss / 2) / math.log(1 - threshold ** BAND)))


def signatures(docs: DataFrame, n: int, threshold: float) -> DataFrame:
    """doc_id, n_shingles, digest of the set and the bands of both collections, for every whole text."""
    sides = 2 * bands_per_side(threshold)
    factors, offsets = series(sides * BAND, 3), series(sides * BAND, 4)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in arrow_texts(batches, 500):
            sets = list(shingle_sets(texts, n))
            sizes = np.array([len(s) for s in sets])
            bands = np.zeros((len(sets), sides), np.uint64)
            if full := np.flatnonzero(sizes).tolist():
                every = np.concatenate([sets[i] for i in full])
                at = np.cumsum(sizes[full]) - sizes[full]
                for j, (a, b) in enumerate(zip(factors, offsets)):
                    least = np.minimum.reduceat((every ^ b) * a, at)
                    bands[full, j // BAND] = mixed(bands[full, j // BAND] * np.uint64(31) + least)
            yield pa.RecordBatch.from_arrays([
                keys, pa.array(sizes, pa.int64()), pa.array([hashlib.md5(s.tobytes()).digest() for s in sets], pa.binary()),
                pa.array(list(bands.view(np.int64)), pa.list_(pa.int64()))], ["doc_id", "n_shingles", "digest", "bands"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(run, "doc_id long, n_shingles long, digest binary, bands array<long>"))


def table_links(sets: DataFrame) -> DataFrame:
    """Links between documents with a common key: every document to the first one with its key.

    ``sets`` has doc_id and bands.  Keys are dealt by range together with the ids, so
    a key that very many documents share is spread over tasks; what its parts link to
    is linked in turn.
    """
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                bands = part.column(1).flatten().to_numpy().view(np.uint64).reshape(part.num_rows, 2, -1)
                m = bands.shape[2]
                pairs = mixed(bands[:, 0, :, None] * np.uint64(3) + series(m * m, 5).reshape(m, m) ^ bands[:, 1, None, :])
                yield pa.RecordBatch.from_arrays([pa.array(pairs.ravel().view(np.int64)), pa.array(
                    np.repeat(part.column(0).to_numpy(), m * m))], ["key", "id"])

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows arrive by key and id.  The first and last key may go on in other tasks: their rows have a key."""
        key, head, first = None, None, True
        out = lambda k, a, b: pa.RecordBatch.from_arrays([pa.array(k, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["key", "a", "b"])
        for batch in batches:
            if not batch.num_rows:
                continue
            k, i = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            new = np.concatenate([[first or k[0] != key], k[1:] != k[:-1]])
            at = np.maximum.accumulate(np.where(new, np.arange(len(k)), -1))
            to = np.where(at >= 0, i[at], 0 if head is None else head)
            linked = to != i
            yield out([None] * int(linked.sum()), i[linked], to[linked])
            if first:
                yield out([k[0]], [i[0]], [i[0]])
            key, head, first = int(k[-1]), int(to[-1]), False
        if not first:
            yield out([key], [head], [head])

    tasks = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (sets.select("doc_id", "bands").mapInArrow(keys, "key long, id long")
               .repartitionByRange(tasks, "key", "id").sortWithinPartitions("key", "id"))
    found = materialize(ordered.mapInArrow(heads, "key long, a long, b long").distinct(), "near-links")
    edges = found.where("key is not null")
    joined = edges.join(edges.groupBy("key").agg(F.min("a").alias("to")), "key").select("a", F.col("to").alias("b"))
    return found.where("key is null").select("a", "b").unionByName(joined).where("a <> b")


def set_links(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Representative of each set's component under links of at least ``threshold``, computed exactly."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    forest = Forest(n)
    edges = np.concatenate([[0], np.cumsum(sizes)])
    _, tokens, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(n), sizes)
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    rarest = np.lexsort((rank[tokens], owner))       # within each set the rarest n-grams come first
    short = sizes - np.ceil(threshold * sizes - 1e-9).astype(np.int64) + 1
    place = np.arange(len(tokens)) - np.repeat(edges[:-1], sizes)
    chosen = rarest[(place < np.repeat(short, sizes))]
    chosen = chosen[counts[tokens[chosen]] > 1]
    by_token = chosen[np.argsort(tokens[chosen], kind="stable")]
    posting, posting_tokens = owner[by_token], tokens[by_token]
    starts = np.searchsorted(posting_tokens, tokens[chosen])
    stops = np.searchsorted(posting_tokens, tokens[chosen], "right")
    mine = np.searchsorted(owner[chosen], np.arange(n + 1))
    held = np.zeros(len(counts), bool)
    for i in range(n):
        lists = [posting[a:b] for a, b in zip(starts[mine[i]:mine[i + 1]], stops[mine[i]:mine[i + 1]]) if b - a > 1]
        if not lists:
            continue
        others = np.unique(np.concatenate(lists))
        others = others[(others > i) & (sizes[others] >= threshold * sizes[i] - 1e-9) & (threshold * sizes[others] <= sizes[i] + 1e-9)]
        own = tokens[edges[i]:edges[i + 1]]
        held[own] = True
        for j in others.tolist():
            if forest.find(i) != forest.find(j):
                both = int(np.count_nonzero(held[tokens[edges[j]:edges[j + 1]]]))
                if both >= threshold * (sizes[i] + sizes[j] - both) - 1e-9:
                    forest.join(i, j)
        held[own] = False
    return forest.roots()


def confirmed_links(docs: DataFrame, members: DataFrame, n: int, threshold: float) -> DataFrame:
    """Links of at least ``threshold`` that connect the documents of ``members``: a, b.

    ``members`` has doc_id, family and n_shingles.
    """
    families = members.groupBy("family").agg(F.sum("n_shingles").alias("total"))
    tasks = max(1, math.ceil((families.where(F.col("total") <= TASK_SHINGLES).agg(F.sum("total")).first()[0] or 0) / TASK_SHINGLES))
    blocks = F.ceil(2 * F.col("total") / TASK_SHINGLES).cast("int")
    own = F.pmod(F.xxhash64("doc_id", "family"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: b != F.col("own"))
    alone = F.concat_ws("-", F.lit("small"), F.pmod(F.xxhash64("family"), F.lit(tasks)))
    pairs = F.transform(others, lambda b: F.concat_ws("-", "family", F.least("own", b), F.greatest("own", b)))
    dealt = (members.join(families, "family").withColumn("blocks", blocks).withColumn("own", own)
             .withColumn("tasks", F.when(F.col("total") <= TASK_SHINGLES, F.array(alone)).otherwise(pairs))
             .select("doc_id", "tasks"))

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in arrow_texts(batches, 500):
            yield pa.RecordBatch.from_arrays([rows, pa.array([s.view(np.int64) for s in shingle_sets(texts, n)], pa.list_(pa.int64()))], ["row", "grams"])

    def links(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        grams = table["grams"].combine_chunks()
        flat, at = grams.flatten().to_numpy().view(np.uint64), grams.offsets.to_numpy() - grams.offsets[0].as_py()
        roots = set_links([flat[at[i]:at[i + 1]] for i in order], threshold)
        linked = roots != np.arange(len(roots))
        return pa.table({"a": ids[order][linked], "b": ids[order][roots[linked]]})

    sets = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .join(dealt.hint("merge"), "doc_id")     # members grow with the corpus: never broadcast
            .select(F.struct("doc_id", "tasks").alias("row"), "text")
            .mapInArrow(to_sets, "row struct<doc_id:long,tasks:array<string>>, grams array<long>"))
    return (sets.select(F.explode("row.tasks").alias("task"), "row.doc_id", "grams")
            .groupBy("task").applyInArrow(links, "a long, b long"))


def near_duplicates(docs: DataFrame, n: int = 5, threshold: float = 0.8) -> DataFrame:
    """Group of near duplicates of every document: doc_id, n_shingles, component_id, kept.

    ``component_id`` is the smallest doc_id reachable over links of a Jaccard
    similarity of at least ``threshold`` between sets of word ``n``-grams; ``kept``
    marks that document.  Null and empty texts link with nothing.  Rows that repeat a
    doc_id are one document: each row is returned, all with the same component.
    """
    signed = materialize(signatures(docs, n, threshold), "near-signatures")
    filled = signed.where("n_shingles > 0 and doc_id is not null")
    classes = materialize(filled.groupBy("digest").agg(F.min(F.struct("doc_id", "n_shingles", "bands")).alias("r"))
                          .select("digest", "r.*"), "near-classes")
    families = connected_components(table_links(classes))
    heads = families.select(F.col("component").alias("id"), "component").distinct()
    members = materialize(classes.select("doc_id", "n_shingles")
                          .join(families.unionByName(heads).select(F.col("id").alias("doc_id"), F.col("component").alias("family")), "doc_id"),
                          "near-families")
    links = confirmed_links(docs, members, n, threshold)
    copies = (filled.select("doc_id", "digest").join(classes.select("digest", F.col("doc_id").alias("first")), "digest")
              .where("doc_id <> first").select("doc_id", "first"))
    found = connected_components(links.unionByName(copies.toDF("a", "b")))
    component = F.coalesce("component", "doc_id")
    return (signed.select("doc_id", "n_shingles").join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")))


def drop_near_duplicates(docs: DataFrame, n: int = 5, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, and one row of each document.

    Rows without a doc_id cannot be told apart and all stay.
    """
    kept = near_duplicates(docs.select("doc_id", "text"), n, threshold).where("kept").select("doc_id").distinct()
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    known = (docs.join(kept, docs["doc_id"].cast("long") == kept["doc_id"], "left_semi").groupBy("doc_id")
             .agg(F.min_by(row, F.xxhash64("text")).alias("row")).select("row.*"))
    return known.unionByName(docs.where("doc_id is null"))
