"""Toxicity scores learned from confirmed toxic documents and unlabelled text.

Labels confirm some toxic documents; all other text is unlabelled, not clean. So the
classifiers minimise the non-negative positive-unlabelled risk: the unlabelled text's loss as
"clean" less the part that its toxic share (the class prior) accounts for, never below zero.

They don't see words but two statistics of each document's words: how much more often the
beginnings of its words occur in confirmed documents than in all text. Tasks count beginnings
in a table of fixed size and the documents in a grid over both statistics, so all rows take
part and what the classifiers train on does not grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm.common import WORD_SLICE_BYTES, checkpointed, merged, packed_rows, text_bytes, text_slices
from streamlens.llm.language import distinct_words
from streamlens.sources.tables import broadcast_checked, read_table

# Sizes in bytes of the word beginnings that are counted; inflected forms share them. The longest is most words whole.
BEGINNINGS = (4, 5, 6, 7, 8, 10, 12)
# Bits of the table that beginnings are counted in, whatever their number.
SLOT_BITS = 20
# Documents that a beginning needs before its own share of toxic ones outweighs the mean share.
TRUST = 20.0
# Cells of the grid along each statistic, and the values that they span.
CELLS, SPAN = 64, np.array([4.0, 4.0])
# Size, steps and number of the classifiers whose scores are averaged.
HIDDEN, STEPS, CLASSIFIERS = 8, 1500, 5
PUNCTUATION = "\"'()[]{}<>*_-.,;:!?#$%&"


def document_words(texts: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct lower-case words, and the row and word of each document's different words, by row."""
    words, word_of, row_of = distinct_words(pc.utf8_lower(texts))
    pairs = np.unique(row_of.astype(np.int64) * (len(words) + 1) + word_of)
    bare = pc.utf8_trim(pc.utf8_slice_codeunits(words, 1), characters=PUNCTUATION)
    return bare, pairs // (len(words) + 1), pairs % (len(words) + 1)


def beginning_slots(words: pa.Array) -> np.ndarray:
    """For each word the table slots of its beginnings."""
    raw, starts = text_bytes(pa.chunked_array([words]))
    longest = BEGINNINGS[-1]
    at = np.arange(longest)
    chars = np.append(raw, np.zeros(longest, np.uint8))[starts[:-1, None] + at]
    chars = np.where(at < np.diff(starts)[:, None], chars, 0).astype(np.uint64)
    rolling, slots = np.zeros(len(words), np.uint64), []
    for k in range(longest):
        rolling = (rolling + chars[:, k] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        rolling ^= rolling >> np.uint64(29)
        if k + 1 in BEGINNINGS:
            slots.append((rolling * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - SLOT_BITS))
    return np.stack(slots, 1).astype(np.int64)


def beginning_counts(docs: DataFrame) -> np.ndarray:
    """How many rows of each ``fold`` (0 or 1) have each word beginning; the last column counts the rows."""
    size = 2**SLOT_BITS + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, size))
        for rows in text_slices(batches, limit=WORD_SLICE_BYTES // 2):
            words, row, word = document_words(rows["text"])
            slots, fold = beginning_slots(words), rows["fold"].to_numpy()
            for f in (0, 1):
                having = np.bincount(word[fold[row] == f], minlength=len(words))
                for column in slots.T:
                    totals[f, :-1] += np.bincount(column, having, size - 1)
                totals[f, -1] += (fold == f).sum()
        yield packed_rows("counts", [totals.ravel()])

    sums = merged(docs.select("text", "fold").mapInArrow(count, "counts binary"), np.add, "f8")
    return np.zeros((2, size)) if sums is None else sums.reshape(2, size)


def evidence(every: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Log of how much likelier a document with each beginning is confirmed toxic than any document."""
    share = max(toxic[-1], 0.5) / max(every[-1], 1.0)
    return np.log((toxic[:-1] + TRUST * share) / (every[:-1] + TRUST) / share).astype(np.float32)


def with_cells(docs: DataFrame, tables: list[np.ndarray]) -> DataFrame:
    """``docs`` without ``text``, and per evidence table the grid cell of each document (``cells``).

    A document's statistics are its word with the most evidence, and how much all its words have beyond the usual.
    """
    base = docs.select(*[c for c in docs.columns if c != "text"], "text")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, limit=WORD_SLICE_BYTES // 2):
            words, row, word = document_words(rows["text"])
            slots, first = beginning_slots(words), np.flatnonzero(np.diff(row, prepend=-1))
            cells = np.zeros((len(rows), len(tables)), np.int32)
            for k, table in enumerate(tables if len(row) else []):
                own = table[slots].max(1)[word]
                stats = np.zeros((len(rows), 2))
                stats[row[first], 0] = np.maximum.reduceat(own, first)
                stats[:, 1] = np.log1p(np.bincount(row, np.maximum(0, own - 1), len(rows)))
                place = np.clip(stats / SPAN * CELLS, 0, CELLS - 1).astype(np.int32)
                cells[:, k] = place[:, 0] * CELLS + place[:, 1]
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * len(tables)), pa.array(cells.ravel()))
            yield from rows.drop_columns(["text"]).append_column("cells", lists).combine_chunks().to_batches()

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in base.schema if f.name != "text")
    return base.mapInArrow(measure, f"{kinds}, cells array<int>")


@dataclass
class Classifier:
    """One hidden layer over the two statistics of a grid cell."""

    weights: list[np.ndarray]

    @staticmethod
    def inputs() -> np.ndarray:
        at = np.arange(CELLS * CELLS)
        return np.column_stack([at // CELLS, at % CELLS, np.full(len(at), CELLS / 2)]) / (CELLS / 4) - [2, 2, 1]

    def logits(self) -> np.ndarray:
        return np.tanh(self.inputs() @ self.weights[0]) @ self.weights[1]


def train(every: np.ndarray, toxic: np.ndarray, prior: float, seed: int) -> Classifier:
    """Fit one classifier to the shares of unlabelled and of confirmed documents in each cell.

    With logistic loss the risk is ``prior * loss(toxic as toxic) + max(0, loss(all as clean) -
    prior * loss(toxic as clean))``. Where the second term would fall below zero, the step goes
    the other way, which undoes what was learned by heart.
    """
    random, x = np.random.default_rng(seed), Classifier.inputs()
    model = Classifier([random.normal(size=(3, HIDDEN)), random.normal(size=HIDDEN) / HIDDEN])
    first, second = ([np.zeros_like(w) for w in model.weights] for _ in range(2))
    for step in range(1, STEPS + 1):
        hidden = np.tanh(x @ model.weights[0])
        logit = hidden @ model.weights[1]
        p = 1 / (1 + np.exp(-logit))
        clean = np.logaddexp(0, logit)
        if (every - prior * toxic) @ clean >= 0:
            slope = prior * toxic * (p - 1) + (every - prior * toxic) * p
        else:
            slope = -(every - prior * toxic) * p
        inner = np.outer(slope, model.weights[1]) * (1 - hidden**2)
        for w, g, m, v in zip(model.weights, [x.T @ inner, hidden.T @ slope], first, second, strict=True):
            m += 0.1 * (g + 1e-5 * w - m)
            v += 0.01 * (g**2 - v)
            w -= 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return model


def learn_evidence(texts: DataFrame, confirmed: DataFrame) -> list[np.ndarray]:
    """Evidence of word beginnings for rows of ``fold`` 0, for those of ``fold`` 1, and for new texts.

    A fold's own evidence comes from the other fold, so that no document vouches for itself.
    Both tables have columns ``text, fold``; confirmed toxic texts are among all texts too.
    """
    every, toxic = beginning_counts(texts), beginning_counts(confirmed)
    return [evidence(every[1], toxic[1]), evidence(every[0], toxic[0]), evidence(every.sum(0), toxic.sum(0))]


def fit(training: DataFrame) -> np.ndarray:
    """The score of each grid cell, learned from all rows with ``cell`` and ``toxic``.

    Rows with ``toxic`` 1 are confirmed; everything else is unlabelled, also rows with 0, which
    only help to tell the class prior: the toxic share of labelled rows, which should be a fair
    sample. Without confirmed rows every cell scores 0.
    """
    confirmed = F.coalesce((F.col("toxic") == 1).cast("long"), F.lit(0))
    grid = training.groupBy("cell").agg(
        F.count("*").alias("n"), F.count("toxic").alias("labelled"), F.sum(confirmed).alias("toxic")
    ).toArrow()
    every, labelled, toxic = np.zeros((3, CELLS * CELLS))
    for sums, column in ((every, "n"), (labelled, "labelled"), (toxic, "toxic")):
        sums[grid["cell"].to_numpy()] = grid[column].to_numpy()
    if not toxic.sum():
        return toxic
    prior = toxic.sum() / labelled.sum()
    models = [train(every / every.sum(), toxic / toxic.sum(), prior, seed) for seed in range(CLASSIFIERS)]
    return np.mean([1 / (1 + np.exp(-m.logits())) for m in models], 0)


def score_texts(docs: DataFrame, labels: DataFrame, training: Column) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: likelier toxic) for every row of ``docs``.

    ``labels`` holds ``doc_id, toxic``; several labels of one id count as toxic if one is. Rows
    where ``training`` holds are learned from, by label or as unlabelled text. Null and empty
    texts score as texts without evidence. Repeated rows and null ids are kept, the latter
    unlabelled; other columns are ignored and an empty table gives an empty result.
    """
    fold = F.coalesce(F.floor(F.crc32(F.col("doc_id").cast("string").cast("binary")) / 3) % 2, F.lit(0)).cast("int")
    docs = docs.select("doc_id", "text", fold.alias("fold"), F.coalesce(training, F.lit(False)).alias("training"))
    labels = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    known = docs.where("training")
    confirmed = known.join(broadcast_checked(labels.where("toxic = 1")), "doc_id")
    placed = checkpointed(with_cells(docs, learn_evidence(known, confirmed)))
    own = placed.where("training").join(labels, "doc_id", "left").select(F.col("cells")[F.col("fold")].alias("cell"), "toxic")
    scores = docs.sparkSession.createDataFrame(pa.table({"cell": np.arange(CELLS * CELLS, dtype=np.int32), "score": fit(own)}))
    return placed.select("doc_id", F.col("cells")[2].alias("cell")).join(F.broadcast(scores), "cell").select("doc_id", "score")


def kept_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: a third of all ids, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of every document, learned from the confirmed ones that are not kept out."""
    held_out = kept_out(F.col("doc_id"))
    scored = score_texts(read_table(spark, base, "documents"), read_table(spark, base, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
