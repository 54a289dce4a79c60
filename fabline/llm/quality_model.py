"""Quality scores from document statistics by kernel ridge regression.

Random Fourier features turn a Gaussian kernel over a few statistics of a text
into a linear model.  Its normal equations are sums over rows, so each partition
adds up its own part and only these sums meet.  Isotonic regression on labelled
rows that the fit did not see turns the raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fabline.llm.languages import fold
from fabline.llm.texts import arrow_texts
from fabline.session import materialize

STATISTICS = ["log_words", "word_chars", "word_spread", "upper", "digits", "marks", "signs", "exclaimed",
              "distinct_words", "top_word", "repeated_pairs", "repeated_lines", "line_words", "letters"]
MARKS, SIGNS = ".,;:'\"()?-", "#*$%&|<>{}[]=_~^\\@+/"


def text_statistics(text: str) -> list[float]:
    """Statistics of one whole text; all 0 without a word."""
    words = text.split()
    n = len(words)
    if not n:
        return [0.0] * len(STATISTICS)
    raw = text.encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    chars = len(text)
    sizes = np.fromiter(map(len, words), np.int32, n)
    ids: dict[str, int] = {}
    places = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, n)
    pairs = places[:-1] * len(ids) + places[1:]
    lines = text.split("\n")
    upper = int(counts[65:91].sum())
    return [np.log1p(n), sizes.mean(), sizes.std(), upper / chars, counts[48:58].sum() / chars,
            counts[[ord(c) for c in MARKS]].sum() / n, counts[[ord(c) for c in SIGNS]].sum() / n, counts[33] / n,
            len(ids) / n ** 0.9, np.bincount(places).max() / n, 1 - len(np.unique(pairs)) / max(1, len(pairs)),
            1 - len(set(lines)) / len(lines), np.log1p(n / len(lines)),
            (counts[65:91].sum() + counts[97:123].sum() + counts[192:].sum()) / chars]


def with_statistics(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns of every row with ``x``, the statistics of its whole ``text`` (null: empty)."""
    row = F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in arrow_texts(batches):
            x = pa.array([text_statistics(t) for t in texts], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([rows, x], ["row", "x"])

    kind = docs.select(row).schema["row"].dataType.simpleString()
    return docs.select(row, "text").mapInArrow(run, f"row {kind}, x array<double>").select("row.*", "x")


@dataclass
class QualityModel:
    centre: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    shifts: np.ndarray
    weights: np.ndarray
    raw: np.ndarray           # calibration: raw scores and their probabilities, both ascending
    chance: np.ndarray

    def features(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.centre) / self.scale, -8, 8)
        return np.hstack([np.cos(z @ self.waves + self.shifts) * np.sqrt(2 / len(self.shifts)), np.ones((len(x), 1))])

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.features(x) @ self.weights, self.raw, self.chance)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(parts: DataFrame, sums: int = 8) -> np.ndarray:
    """Sum of the arrays in column ``s``: first within a few tasks, then of their results."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for i in range(batch.num_rows):          # one array at a time is in memory
                s = batch.column(0)[i].values.to_numpy(zero_copy_only=False)
                total = s.copy() if total is None else total + s
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], ["s"])

    return np.sum([np.array(r.s) for r in parts.repartition(sums).mapInArrow(add, "s array<double>").collect()], 0)


def isotonic(x: np.ndarray, y: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weighted non-decreasing fit: centres of its levels and their values."""
    levels: list[list[float]] = []
    for a, b, c in zip(x, y, w):
        levels.append([a * c, b * c, c])
        while len(levels) > 1 and levels[-2][1] * levels[-1][2] >= levels[-1][1] * levels[-2][2]:
            top = levels.pop()
            levels[-1] = [p + q for p, q in zip(levels[-1], top)]
    out = np.array(levels)
    return out[:, 0] / out[:, 2], out[:, 1] / out[:, 2]


def train(rows: DataFrame, waves: int = 256, ridge: float = 1e-3, seed: int = 5) -> QualityModel | None:
    """Model from rows with ``x`` and ``y`` (0 or 1); None without rows.

    Every fourth row, chosen by a digest of its statistics, is kept for calibration.
    """
    d = len(STATISTICS)
    part = rows.withColumn("calibrates", F.pmod(F.xxhash64("x"), F.lit(4)) == 0)
    moments = rows.agg(F.count("*").alias("n"), *[f(F.col("x")[i]).alias(f"{k}{i}") for i in range(d)
                                                 for k, f in (("m", F.avg), ("s", F.stddev_pop))]).first()
    if not moments.n:
        return None
    rng = np.random.default_rng(seed)
    model = QualityModel(np.array([moments[f"m{i}"] for i in range(d)]),
                         np.array([moments[f"s{i}"] or 1.0 for i in range(d)]),
                         rng.standard_normal((d, waves)) / np.sqrt(d), rng.uniform(0, 2 * np.pi, waves),
                         np.zeros(waves + 1), np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    shared = model

    def normal_equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((waves + 1, waves + 2))
        for batch in batches:
            if batch.num_rows:
                z, y = shared.features(_matrix(batch.column(0))), batch.column(1).to_numpy(zero_copy_only=False)
                total += z.T @ np.hstack([z, y[:, None]])
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], ["s"])

    fits = part.where(~F.col("calibrates")).select("x", F.col("y").cast("double").alias("y"))
    total = _summed(fits.mapInArrow(normal_equations, "s array<double>")).reshape(waves + 1, waves + 2)
    lam = ridge * max(1.0, total[-1, waves]) * np.eye(waves + 1)
    lam[-1, -1] = 1e-6
    model.weights = np.linalg.solve(total[:, :-1] + lam, total[:, -1])

    bins = 400

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((3, bins))
        for batch in batches:
            if batch.num_rows:
                raw, y = model.features(_matrix(batch.column(0))) @ model.weights, batch.column(1).to_numpy(zero_copy_only=False)
                at = np.clip((raw + 0.5) * bins / 2, 0, bins - 1).astype(int)
                total += [np.bincount(at, v, bins) for v in (np.ones(len(y)), raw, y)]
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], ["s"])

    checks = part.where(F.col("calibrates")).select("x", F.col("y").cast("double").alias("y"))
    n, raw, y = _summed(checks.mapInArrow(binned, "s array<double>")).reshape(3, bins)
    seen = n > 0
    if seen.any():
        model.raw, model.chance = isotonic(raw[seen] / n[seen], (y[seen] + 0.0) / n[seen], n[seen])
    return model


def score_rows(rows: DataFrame, model: QualityModel | None) -> DataFrame:
    """Replaces ``x`` by ``score``; without a model every score is 0.5."""
    if model is None:
        return rows.drop("x").withColumn("score", F.lit(0.5))
    keep = [c for c in rows.columns if c != "x"]
    row = F.struct(*keep).alias("row")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = model.score(_matrix(batch.column(1))) if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score, pa.float64())], ["row", "score"])

    kind = rows.select(row).schema["row"].dataType.simpleString()
    return rows.select(row, "x").mapInArrow(run, f"row {kind}, score double").select("row.*", "score")


def train_on_labels(rows: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Model from ``rows`` (doc_id, x) that have a label.

    Several labels of a document count by their mean; null ones are left out.
    """
    marks = labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg(F.round(F.avg("quality")).alias("y"))
    return train(rows.join(marks, "doc_id").select("x", "y"))


def score_quality(docs: DataFrame, labels: DataFrame, held_out: int = 1, folds: int = 3) -> DataFrame:
    """Quality score of every document: doc_id, held_out, score (0 to 1), predicted.

    Labels are learned only from documents outside the held-out fold.  Null and
    empty texts get the score that their statistics (all 0) have.  Repeated rows are
    scored each; columns other than doc_id and text are ignored.
    """
    out = fold("doc_id", folds) == held_out
    rows = materialize(with_statistics(docs, ["doc_id"]).withColumn("held_out", out), "quality-statistics")
    model = train_on_labels(rows.where(~F.col("held_out")), labels)
    return score_rows(rows, model).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose score reaches ``least``; learns from all that are labelled."""
    model = train_on_labels(materialize(with_statistics(docs, ["doc_id"]), "quality-statistics"), labels)
    if model is None:
        return docs

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            pairs = arrow_texts([pa.RecordBatch.from_arrays([pa.nulls(len(texts)), texts], ["none", "text"])])
            good = [model.score(np.array([text_statistics(t) for t in part])) >= least for _, part in pairs]
            if good:
                yield batch.filter(pa.array(np.concatenate(good)))

    return docs.mapInArrow(run, docs.schema)
