"""Text quality scores: ridge regression on random Fourier features of document statistics.

Random cosines of a document's statistics approximate a Gaussian kernel, so a linear fit on
them is a kernel machine whose size does not depend on the number of documents. Tasks sum
their share of the normal equations; an isotonic fit on scores of documents that the scored
fold did not train on turns scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm.common import WORD_SLICE_BYTES, checkpointed, merged, packed_rows, text_bytes, text_slices
from streamlens.llm.language import distinct_words, held_out
from streamlens.sources.tables import read_table

# Byte classes whose share of a text is a statistic.
CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "digit": b"0123456789",
    "stop": b".?",
    "comma": b",;:",
    "shout": b"!",
    "symbol": b"#$%&*+<=>@\\^_`{|}~",
    "bracket": b"()[]/\"'-",
    "line": b"\n",
    "wide": bytes(range(128, 256)),
}
# Features, kernel width (in standard deviations), ridge strength a row, score bins.
FEATURES, WIDTH, RIDGE, BINS = 256, 4.0, 1e-3, 1000


def statistics(texts: pa.ChunkedArray) -> np.ndarray:
    """One row of statistics for each text; null counts as empty."""
    raw, starts = text_bytes(texts)
    sizes, n = np.diff(starts), len(texts)
    of = np.zeros(256, np.int64)
    for k, members in enumerate(CLASSES.values(), 1):
        of[list(members)] = k
    row = np.repeat(np.arange(n), sizes)
    shares = np.bincount(row * (len(CLASSES) + 1) + of[raw], minlength=n * (len(CLASSES) + 1)).reshape(n, -1)[:, 1:]
    words, word_of, row_of = distinct_words(texts)
    count = np.bincount(row_of, minlength=n)
    length = pc.utf8_length(words).to_numpy(zero_copy_only=False)[word_of] - 1.0
    pairs = row_of.astype(np.int64) * (len(words) + 1) + word_of
    different = np.bincount(np.unique(pairs) // (len(words) + 1), minlength=n)
    mean = np.bincount(row_of, length, n) / np.maximum(1, count)
    spread = np.sqrt(np.maximum(0, np.bincount(row_of, length**2, n) / np.maximum(1, count) - mean**2))
    short = np.bincount(row_of, length <= 3, n) / np.maximum(1, count)
    return np.column_stack(
        [np.sqrt(shares / np.maximum(1, sizes)[:, None]), np.log1p(sizes), mean, spread, short, different / np.maximum(1, count) ** 0.9]
    )


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and an array of statistics for every row of ``docs``."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, limit=WORD_SLICE_BYTES // 2):
            x = statistics(rows["text"])
            offsets = pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1])
            stats = pa.ListArray.from_arrays(offsets, pa.array(x.ravel()))
            yield pa.RecordBatch.from_arrays([pa.concat_arrays(rows["doc_id"].chunks), stats], names=["doc_id", "stats"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(measure, "doc_id long, stats array<double>")


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long arrays as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


@dataclass
class QualityModel:
    """Scaling, random directions, weights per fold and for all, and the calibration steps."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    steps: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        random = np.random.default_rng(7)
        directions = random.normal(size=(len(self.mean), FEATURES)) / WIDTH
        shifts = random.uniform(0, 2 * np.pi, FEATURES)
        z = np.clip((stats - self.mean) / self.scale, -8, 8)
        return np.column_stack([np.cos(z @ directions + shifts) * np.sqrt(2 / FEATURES), z / 8, np.ones(len(z))])

    def bins(self, stats: np.ndarray, fold: int) -> np.ndarray:
        raw = self.features(stats) @ self.weights[fold]
        return np.clip((raw + 0.5) / 2 * BINS, 0, BINS - 1).astype(np.int64)


def isotonic(n: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Rising share of good rows by score bin: pool neighbours that fall, carry over empty bins."""
    blocks: list[list[float]] = []
    for k in range(len(n)):
        if n[k]:
            blocks.append([good[k], n[k], k])
            while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
                g, m, _ = blocks.pop()
                blocks[-1][0] += g
                blocks[-1][1] += m
    centres = [b[2] for b in blocks]
    return np.interp(np.arange(len(n)), centres, [(b[0] + 0.5) / (b[1] + 1) for b in blocks]) if blocks else np.full(len(n), 0.5)


def fit(labelled: DataFrame) -> QualityModel:
    """Learn from columns ``stats`` (array), ``label`` (0 or 1) and ``fold`` (0 or 1), on all rows.

    Without rows every text gets the score 0.5.
    """
    width = len(CLASSES) + 5
    moments = labelled.agg(
        *[f(F.col("stats")[k]).alias(f"{n}{k}") for k in range(width) for n, f in (("m", F.avg), ("s", F.stddev_pop))]
    ).first()
    mean, scale = (np.array([moments[f"{n}{k}"] or 0.0 for k in range(width)]) for n in "ms")
    size = FEATURES + width + 1
    model = QualityModel(mean, np.where(scale > 1e-9, scale, 1.0), np.zeros((3, size)), np.full(BINS, 0.5))
    if moments["m0"] is None:
        return model

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, size, size + 1))
        for batch in batches:
            x, y, fold = model.features(matrix(batch["stats"])), batch["label"].to_numpy(), batch["fold"].to_numpy()
            for k in (0, 1):
                a = x[fold == k]
                totals[k] += a.T @ np.column_stack([a, y[fold == k]])
        yield packed_rows("sums", [totals.ravel()])

    sums = merged(labelled.mapInArrow(equations, "sums binary"), np.add, "f8").reshape(2, size, size + 1)
    for k, total in enumerate([sums[1], sums[0], sums[0] + sums[1]]):  # a fold is scored by the other's fit
        rows = max(1.0, total[-1, -2])
        model.weights[k] = np.linalg.solve(total[:, :-1] + np.eye(size) * RIDGE * rows, total[:, -1])

    def calibrate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BINS))
        for batch in batches:
            stats, y, fold = matrix(batch["stats"]), batch["label"].to_numpy(), batch["fold"].to_numpy()
            for k in (0, 1):
                at = model.bins(stats[fold == k], k)
                counts += [np.bincount(at, minlength=BINS), np.bincount(at, y[fold == k], BINS)]
        yield packed_rows("counts", [counts.ravel()])

    n, good = merged(labelled.mapInArrow(calibrate, "counts binary"), np.add, "f8").reshape(2, BINS)
    model.steps = isotonic(n, good)
    return model


def score(stats: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for every row with ``stats``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.steps[model.bins(matrix(batch["stats"]), 2)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], names=["doc_id", "score"])

    return stats.select("doc_id", "stats").mapInArrow(run, "doc_id long, score double")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones not held out."""
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    stats = checkpointed(with_statistics(docs))
    known = labels.where("quality IS NOT NULL").select("doc_id", F.col("quality").cast("double").alias("label"))
    fold = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 3).cast("int")
    train = stats.where(~held_out(F.col("doc_id"))).join(known, "doc_id").select("stats", "label", fold.alias("fold"))
    scored = score(stats, fit(checkpointed(train)))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
