"""SentencePiece encoding and decoding of whole text columns with a batched Viterbi search.

A text's distinct words are encoded once, each with all spaces before it, as no piece has a
space after another character. Words of equal length advance together, one
character at a time: substring hashes probe the sorted piece keys, and a vectorised maximum
over the pieces that end at that character stores each word's back-pointer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from streamlens.llm.common import WORD_SLICE_BYTES, ranges, text_slices
from streamlens.llm.pieces import SPACE, PieceTable, equal_lengths, read_model
from streamlens.sources.tables import read_table

# Score of an unknown character below that of the worst piece, as the public library sets it.
UNKNOWN_PENALTY = 10.0
# Columns of very long words that are looked up at a time.
COLUMNS = 4096


def best_cuts(chars: np.ndarray, table: PieceTable) -> tuple[np.ndarray, np.ndarray]:
    """For each word and end position, the length and id (-1: unknown character) of its last piece."""
    m, size = chars.shape
    best = np.full((size + 1, m), -np.inf)
    best[0] = 0
    lengths, ids = np.ones((size + 1, m), np.int16), np.full((size + 1, m), -1, np.int32)
    for lo in range(0, size, COLUMNS):
        hi = min(size, lo + COLUMNS)
        found = table.find(chars, lo, hi)
        scores = np.where(found >= 0, table.score[found], -np.inf)
        for end in range(lo + 1, hi + 1):
            n = min(end, found.shape[2])
            # Longest piece first, so that it wins a tie.
            options = best[end - n : end] + scores[:, end - 1 - lo, :n].T[::-1]
            options = np.concatenate([options, best[end - 1 : end] + (table.lowest - UNKNOWN_PENALTY)])
            pick = options.argmax(0)
            best[end] = options[pick, np.arange(m)]
            known = pick < n
            lengths[end] = np.where(known, n - pick, 1)
            ids[end] = np.where(known, found[np.arange(m), end - 1 - lo, lengths[end] - 1], -1)
    return lengths, ids


def encode_words(words: pa.Array, table: PieceTable) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all words end to end, and how many each word has."""
    counts, rows, where, values = np.zeros(len(words), np.int64), [], [], []
    for some, chars in equal_lengths(words):
        lengths, ids = best_cuts(chars, table)
        at, live = np.full(len(some), chars.shape[1]), np.arange(len(some))
        while len(live):
            piece, here = ids[at[live], live], at[live]
            for i in np.flatnonzero(piece < 0):
                raw = chr(chars[live[i], here[i] - 1]).encode()
                rows.append(np.full(len(raw), some[live[i]]))
                where.append(here[i] * 4 - len(raw) + np.arange(len(raw)))
                values.append(np.array([table.byte_id[b] for b in raw], np.int32))
            known = piece >= 0
            rows.append(some[live[known]])
            where.append(here[known] * 4 - 1)
            values.append(piece[known])
            at[live] -= lengths[here, live]
            live = live[at[live] > 0]
    if not rows:
        return np.zeros(0, np.int32), counts
    row = np.concatenate(rows)
    order = np.lexsort((np.concatenate(where), row))
    return np.concatenate(values)[order], np.bincount(row, minlength=len(words))


def encode(docs: DataFrame, model: bytes, text: str = "text", to: str = "piece_ids") -> DataFrame:
    """``docs`` with the piece ids of ``text`` in place of ``text``.

    Pieces maximise the summed log probabilities that ``PieceTable`` gives them, as the public
    library does for a unigram model with those scores; characters without a piece become their UTF-8 bytes. Null stays null and
    an empty text has no pieces. A column already named ``to`` is replaced.
    """
    base = docs.select(*[c for c in docs.columns if c not in (text, to)], text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = PieceTable(model)
        for rows in text_slices(batches, text, WORD_SLICE_BYTES // 2):
            column = pa.concat_arrays(rows[text].chunks).cast(pa.large_string())
            mark, glue = pa.scalar(SPACE, pa.large_string()), pa.scalar("", pa.large_string())
            marked = pc.binary_join_element_wise(mark, pc.replace_substring(pc.fill_null(column, ""), " ", SPACE), glue)
            # No space is left in the text, so one can show where a word ends.
            lists = pc.split_pattern(pc.replace_substring_regex(marked, f"([^{SPACE}]){SPACE}", rf"\1 {SPACE}"), " ")
            coded = lists.flatten().dictionary_encode()
            flat, counts = encode_words(coded.dictionary, table)
            word = coded.indices.to_numpy(zero_copy_only=False)
            filled = pc.greater(pc.binary_length(column), 0).fill_null(False).to_numpy(zero_copy_only=False)
            row = pc.list_parent_indices(lists).to_numpy()
            word, row = word[filled[row]], row[filled[row]]
            starts = np.cumsum(counts) - counts
            values = flat[ranges(starts[word], counts[word])]
            sizes = np.bincount(row, counts[word], len(rows)).astype(np.int64)
            offsets = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32), mask=np.append(~column.is_valid().to_numpy(zero_copy_only=False), False))
            out = rows.drop_columns([text]).append_column(to, pa.ListArray.from_arrays(offsets, pa.array(values, pa.int32())))
            yield from out.combine_chunks().to_batches()

    return base.mapInArrow(run, StructType([f for f in base.schema if f.name != text]).add(to, ArrayType(IntegerType())))


def decode(encoded: DataFrame, model: bytes, ids: str = "piece_ids", to: str = "text") -> DataFrame:
    """``encoded`` with the text that the piece ids in ``ids`` stand for in column ``to``.

    Restores every text that ``encode`` got, but for the character U+2581, which the model
    uses for a space. Bytes that form no UTF-8 become U+FFFD; null stays null.
    """
    base = encoded.drop(to)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = PieceTable(model)
        raw = [p.replace(SPACE, " ").encode() for p in table.text]
        for byte, i in table.byte_id.items():
            raw[i] = bytes([byte])
        sizes = np.array([len(r) for r in raw])
        starts, pool = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(raw), np.uint8)
        for rows in text_slices(batches, ids):
            lists = pa.concat_arrays(rows[ids].chunks)
            piece, row = lists.flatten().to_numpy(zero_copy_only=False), pc.list_parent_indices(lists).to_numpy()
            text = pool[ranges(starts[piece], sizes[piece])].tobytes()
            ends = np.append(0, np.cumsum(np.bincount(row, sizes[piece], len(rows)))).astype(np.int64)
            valid = lists.is_valid().to_pylist()
            texts = [text[a + 1 : b].decode(errors="replace") if v else None for a, b, v in zip(ends, ends[1:], valid, strict=False)]
            yield from rows.append_column(to, pa.array(texts, pa.string())).combine_chunks().to_batches()

    return base.mapInArrow(run, StructType([*base.schema.fields]).add(to, "string"))


def document_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Every document's piece ids, their number, and a checksum of the text decoded from them."""
    model = read_model()
    pieces = encode(read_table(spark, base, "documents").select("doc_id", "text"), model)
    return decode(pieces, model).select(
        "doc_id", "piece_ids", F.size("piece_ids").cast("long").alias("n_pieces"), F.sha2("text", 256).alias("decoded_sha256")
    )
