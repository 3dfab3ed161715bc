"""Language identification with segmentation-marginalised unigram models.

A language is a probability for each piece of a fixed public vocabulary. A word's probability
is the sum over all ways to cut it into pieces, found by the forward algorithm for all words
of one length at a time; a text's is the product over its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streamlens.llm.common import WORD_SLICE_BYTES, text_slices
from streamlens.llm.pieces import SPACE, PieceTable, equal_lengths, read_model
from streamlens.sources.tables import read_table

# Longer words are scored in slices of so many characters, which keeps products in range.
WORD_SLICE = 24
# Probability of a character that no piece covers.
UNKNOWN = 1e-7
UNDETERMINED = "und"


def distinct_words(texts: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words (with a leading word mark), and each occurrence's word and row."""
    column = pc.fill_null(texts, "").combine_chunks()
    column = column if isinstance(column, pa.Array) else pa.concat_arrays(column.chunks)
    lists = pc.utf8_split_whitespace(column.cast(pa.large_string()))
    coded = lists.flatten().dictionary_encode()
    words = pc.binary_join_element_wise(pa.scalar(SPACE, pa.large_string()), coded.dictionary, pa.scalar("", pa.large_string()))
    return words, coded.indices.to_numpy(zero_copy_only=False), pc.list_parent_indices(lists).to_numpy()


def word_slices(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words cut into slices of at most ``WORD_SLICE`` characters, and each slice's word."""
    sizes = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    parts, owners = [words.filter(pa.array(sizes <= WORD_SLICE))], [np.flatnonzero(sizes <= WORD_SLICE)]
    for i in np.flatnonzero(sizes > WORD_SLICE):
        word = words[int(i)].as_py()
        cut = [word[k : k + WORD_SLICE] for k in range(0, len(word), WORD_SLICE)]
        parts.append(pa.array(cut, pa.large_string()))
        owners.append(np.full(len(cut), i))
    return pa.concat_arrays(parts), np.concatenate(owners)


def piece_counts(docs: DataFrame, model: bytes) -> DataFrame:
    """``lang, piece, n``: how often each vocabulary piece occurs in the words of each language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, totals = PieceTable(model), {}
        for rows in text_slices(batches, limit=WORD_SLICE_BYTES):
            words, word_of, row_of = distinct_words(rows["text"])
            langs = rows["lang"].combine_chunks().dictionary_encode()
            langs = langs if isinstance(langs, pa.DictionaryArray) else langs.combine_chunks()
            names, lang_of = langs.dictionary.to_pylist(), langs.indices.to_numpy(zero_copy_only=False)[row_of]
            parts, owner = word_slices(words)
            used = np.zeros((len(names), len(words)))
            for k in range(len(names)):
                used[k] = np.bincount(word_of[lang_of == k], minlength=len(words))
            for some, chars in equal_lengths(parts):
                found = table.find(chars, 0, chars.shape[1]).reshape(len(some), -1)
                hit, _ = np.nonzero(found >= 0)
                ids = found[found >= 0]
                for k, name in enumerate(names):
                    sums = totals.setdefault(name, np.zeros(len(table.text)))
                    sums += np.bincount(ids, used[k][owner[some[hit]]], len(table.text))
        for name, sums in totals.items():
            ids = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(ids), pa.string()), pa.array(ids, pa.int32()), pa.array(sums[ids].astype(np.int64))],
                names=["lang", "piece", "n"],
            )

    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = known.select("lang", "text").mapInArrow(count, "lang string, piece int, n long")
    return counts.groupBy("lang", "piece").agg(F.sum("n").alias("n"))


class LanguageModel:
    """Piece probabilities per language; its size depends on vocabulary and languages only."""

    def __init__(self, counts: pa.Table, n_pieces: int, smoothing: float = 0.5) -> None:
        self.languages = sorted(pc.unique(counts["lang"]).to_pylist())
        n = np.full((n_pieces + 1, len(self.languages)), smoothing)
        column = pc.index_in(counts["lang"], pa.array(self.languages, pa.string())).to_numpy()
        n[counts["piece"].to_numpy(), column] += counts["n"].to_numpy()
        self.probability = n / n.sum(0)
        self.probability[-1] = 0.0  # row -1: no piece

    def word_scores(self, words: pa.Array, table: PieceTable) -> np.ndarray:
        """Log probability of each word in each language, over all its segmentations."""
        parts, owner = word_slices(words)
        scores = np.zeros((len(words), len(self.languages)))
        for some, chars in equal_lengths(parts):
            found, size = table.find(chars, 0, chars.shape[1]), chars.shape[1]
            forward = np.zeros((size + 1, len(some), len(self.languages)))
            forward[0] = 1
            for end in range(1, size + 1):
                forward[end] = forward[end - 1] * UNKNOWN
                for n in range(1, min(end, table.longest) + 1):
                    ids = found[:, end - 1, n - 1]
                    at = np.flatnonzero(ids >= 0)
                    if len(at):
                        forward[end, at] += forward[end - n, at] * self.probability[ids[at]]
            np.add.at(scores, owner[some], np.log(forward[size]))
        return scores


def fit(docs: DataFrame, model: bytes) -> LanguageModel:
    """Learn each language's piece probabilities from all rows with a text and a ``lang``."""
    counts = piece_counts(docs, model).toArrow()
    return LanguageModel(counts, len(PieceTable(model).text))


def identify(
    docs: DataFrame, languages: LanguageModel, model: bytes, to: tuple[str, str] = ("lang_pred", "score")
) -> DataFrame:
    """``docs`` with each text's language and its score (0 to 1, the language's share of the evidence).

    Texts that are null or hold no letter get "und" and score 0, as does every text when no
    language was learned. Evidence is tempered by the square root of the number of words, so
    long texts don't all score 1. Repeated rows and null ids are kept; columns named
    as in ``to`` are replaced.
    """
    base = docs.drop(*to)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, names = PieceTable(model), np.array([*languages.languages, UNDETERMINED], object)
        for rows in text_slices(batches, limit=WORD_SLICE_BYTES):
            text = pc.fill_null(rows["text"], "")
            best, score = np.full(len(rows), len(names) - 1), np.zeros(len(rows))
            if len(names) > 1:
                words, word_of, row_of = distinct_words(text)
                scores = languages.word_scores(words, table)
                total = np.stack([np.bincount(row_of, s[word_of], len(rows)) for s in scores.T], 1)
                total /= np.sqrt(np.maximum(1, np.bincount(row_of, minlength=len(rows))))[:, None]
                odds = np.exp(total - total.max(1, keepdims=True))
                lettered = pc.match_substring_regex(text, r"\p{L}").to_numpy()
                best = np.where(lettered, odds.argmax(1), len(names) - 1)
                score = np.where(lettered, odds.max(1) / odds.sum(1), 0)
            out = rows.append_column(to[0], pa.array(names[best], pa.string())).append_column(to[1], pa.array(score))
            yield from out.combine_chunks().to_batches()

    schema = StructType([*base.schema.fields]).add(to[0], "string").add(to[1], "double")
    return base.mapInArrow(predict, schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: a quarter of all ids, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled ones not held out."""
    docs, model = read_table(spark, base, "documents").select("doc_id", "text", "lang"), read_model()
    languages = fit(docs.where(~held_out(F.col("doc_id"))), model)
    found = identify(docs.select("doc_id", "text"), languages, model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
