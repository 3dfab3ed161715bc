"""Removal of long byte strings that occur more than once, by prefix-free parsing.

Triggers, local minima of a rolling hash, cut texts into phrases in a way that depends on
content alone, so repeated text is cut alike everywhere. A phrase stands for all windows of
``length`` bytes whose first trigger is its own. Distinct phrases with their context form the
dictionary; most of it is settled at once: a phrase that recurs with all its windows is
repeated text, one whose text after the trigger is unique has no repeated window. Only
dictionary phrases that share what follows the trigger but differ elsewhere hold the ends of
repeats. Their windows are dealt to parts by distance from the trigger, and parts are settled
like phrases; what is still open then is settled window by window. Every step counts hashes, so
no task holds all places of a common passage, and work grows with the number of places alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streamlens.llm.common import checkpointed, id_filter, may_pass, ranges, text_bytes, text_slices
from streamlens.llm.shingles import mix
from streamlens.sources.tables import read_table

# Text bytes that one vectorised step works on.
STEP_BYTES = 125_000
# Low bits of a trigger's sort key that hold its position.
PLACE = np.uint64(2**28 - 1)
# Windows in a part of a phrase.
PART = 16
# Bytes of a word with its space that passages measured in words have at least, on average.
WORD_BYTES = 4
# Rows with one key that one task may join.
TOGETHER = 1000
# Tasks that rows with one very frequent key are dealt to, as a power of two.
SALT_BITS = 5
# Odd multipliers that join two hashes of 8, 16, 32, ... bytes.
JOIN = np.random.default_rng(20240315).integers(0, 2**64, 32, np.uint64) | np.uint64(1)


def block_hashes(raw: np.ndarray, upto: int) -> dict[int, np.ndarray]:
    """Hashes of the 8, 16, 32, ... ``upto`` bytes from each position on."""
    h = np.append(raw, np.zeros(7, np.uint8)).astype(np.uint64)
    for k in (1, 2, 4):
        h = h[:-k] | (h[k:] << np.uint64(8 * k))
    out, size = {8: mix(h)}, 8
    while size < upto:
        h = out[size]
        later = np.append(h[size:], np.zeros(min(size, len(h)), np.uint64))
        size *= 2
        out[size] = h * JOIN[size.bit_length()] + later
    return out


def string_hash(blocks: dict[int, np.ndarray], start: np.ndarray, size: np.ndarray | int, least: int) -> np.ndarray:
    """Hashes of strings of ``size`` bytes, at least ``least`` and at most three times its power of two."""
    width = power_below(least)
    h, size = blocks[width], np.asarray(size, np.int64)
    both = mix(h[start]) + h[start + (size - width) // 2] * JOIN[0]
    return mix(both + h[start + size - width] * JOIN[1] + size.astype(np.uint64))


def power_below(n: int) -> int:
    """The largest power of two up to ``n``."""
    return 2 ** (n.bit_length() - 1)


def reach_of(length: int) -> int:
    """How many positions of a window may hold its trigger."""
    return power_below(length * 2 // 3)


def phrases(raw: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, dict[int, np.ndarray]]:
    """Triggers with the first and last window that each stands for, and the block hashes."""
    blocks = block_hashes(raw, power_below(length))
    key = (blocks[8] & ~PLACE) | np.arange(len(raw), dtype=np.uint64)
    step = 1
    while step < reach_of(length):
        key = np.minimum(key[:-step], key[step:]) if len(key) > step else key[:0]
        step *= 2
    ends = np.repeat(starts[1:], np.diff(starts))
    window = np.flatnonzero(np.arange(len(raw)) + length <= ends)
    trigger = (key[window] & PLACE).astype(np.int64)
    new = np.ones(len(window), bool)
    new[1:] = (trigger[1:] != trigger[:-1]) | (window[1:] != window[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(window)) - 1
    return trigger[first], window[first], window[last[: len(first)]], blocks


def parts(trigger: np.ndarray, first: np.ndarray, last: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Deal the windows ``first`` to ``last`` of each trigger to parts of ``width`` distances from it.

    Returns each part's trigger, first and last window, and where the text starts that all windows at its distances share.
    """
    nearest, farthest = (trigger - last) // width, (trigger - first) // width
    sizes = farthest - nearest + 1
    owner, distance = np.repeat(np.arange(len(trigger)), sizes), ranges(nearest, sizes) * width
    shared = trigger[owner] - distance
    return trigger[owner], np.maximum(first[owner], shared - width + 1), np.minimum(last[owner], shared), shared


def parsed(docs: DataFrame, length: int, width: int, above: int = 0, wanted: tuple[np.ndarray, np.ndarray] | None = None) -> DataFrame:
    """Parts of phrases: their place, hash of the text that their windows share and of all windows together.

    With ``wanted``, filters for such a hash and a place (``row ^ first``), only parts of ``above`` distances that pass are cut further.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, limit=STEP_BYTES):
            raw, starts = text_bytes(rows["text"])
            trigger, first, last, blocks = phrases(raw, starts, length)
            row = rows["row"].to_numpy()
            if wanted:
                trigger, first, last, shared = parts(trigger, first, last, above)
                keep = np.flatnonzero(may_pass(wanted[0], string_hash(blocks, shared, length - above + 1, length - above + 1)))
                doc = np.searchsorted(starts, first[keep], side="right") - 1
                keep = keep[may_pass(wanted[1], row[doc] ^ (first[keep] - starts[doc]))]
                trigger, first, last = trigger[keep], first[keep], last[keep]
            trigger, first, last, shared = parts(trigger, first, last, width)
            if len(trigger):
                doc = np.searchsorted(starts, first, side="right") - 1
                after = string_hash(blocks, shared, length - width + 1, length - width + 1)
                whole = mix(string_hash(blocks, first, last - first + length, length) + (trigger - first).astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row[doc]),
                        *[pa.array((place - starts[doc]).astype(np.int64)) for place in (trigger, first, last)],
                        pa.array(after.view(np.int64)),
                        pa.array((after if width == 1 else whole).view(np.int64)),
                    ],
                    names=["row", "trigger", "first", "last", "after", "whole"],
                )

    return docs.mapInArrow(parse, "row long, trigger long, first long, last long, after long, whole long")


def passing(df: DataFrame, column: str, allowed: np.ndarray, wanted: bool = True) -> DataFrame:
    """Rows whose ``column`` passes a filter (or, if not ``wanted``, doesn't)."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_pass(allowed, batch[column].to_numpy(zero_copy_only=False)) == wanted))

    return df.mapInArrow(keep, df.schema)


def salted_join(left: DataFrame, right: DataFrame, keys: list[str], frequent: np.ndarray, how: str) -> DataFrame:
    """Join on ``keys``, where ``left`` may hold very many rows with one key and ``right`` holds few.

    ``frequent`` is a filter for the last key column's frequent ids. Their rows in ``left`` are
    dealt to several tasks by ``row``, and those in ``right`` go to all of these.
    """

    def salt(df: DataFrame, copies: bool) -> DataFrame:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hot = may_pass(frequent, batch[keys[-1]].to_numpy())
                if copies:
                    sizes = np.where(hot, 2**SALT_BITS, 1)
                    batch, salts = batch.take(pa.array(np.repeat(np.arange(len(hot)), sizes))), ranges(0 * sizes, sizes)
                else:
                    salts = np.where(hot, mix(batch["row"].to_numpy().astype(np.uint64)) >> np.uint64(64 - SALT_BITS), 0)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(salts.astype(np.int32))], names=[*batch.schema.names, "salt"])

        return df.mapInArrow(add, StructType([*df.schema]).add("salt", "integer"))

    return salt(left, False).join(salt(right, True), [*keys, "salt"], how).drop("salt")


def settled(every: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parts that recur with all their windows, and one place ``row, first, after`` for each distinct part that leaves others open."""
    entries = every.groupBy("after", "whole").agg(
        F.count("*").alias("n"), F.min_by("row", F.xxhash64("row", "first")).alias("row"), F.min_by("first", F.xxhash64("row", "first")).alias("first")
    )
    entries, part = checkpointed(entries), ["after", "whole"]
    frequent = id_filter(entries.where(F.col("n") > TOGETHER).select("whole"))
    whole = salted_join(every, entries.where("n > 1").select(*part), part, frequent, "left_semi")
    open_ = entries.groupBy("after").agg(F.count("*").alias("parts"), F.min("n").alias("least")).where("parts > 1 AND least = 1")
    open_ = checkpointed(open_.select("after", (F.col("parts") > TOGETHER).alias("crowded")))
    crowded = id_filter(open_.where("crowded").select("after"))
    return whole, checkpointed(salted_join(entries.select("row", "first", "after"), open_.select("after"), ["after"], crowded, "left_semi"))


def recurring_windows(every: DataFrame) -> DataFrame:
    """Parts of one window that recur."""
    counts = checkpointed(every.groupBy("whole").count().where("count > 1"))
    frequent = id_filter(counts.where(F.col("count") > TOGETHER).select("whole"))
    return salted_join(every, counts.select("whole"), ["whole"], frequent, "left_semi")


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """Parts ``row, start, end`` of texts that windows occurring more than once cover; they may overlap."""
    reach = reach_of(length)
    every = checkpointed(parsed(docs, length, reach))
    recurring = every.groupBy("after").count().where("count > 1").select("after")
    found, places = settled(checkpointed(passing(every, "after", id_filter(recurring))))
    for above, width in ((reach, PART), (PART, 1)):
        wanted = id_filter(places.select("after")), id_filter(places.select(F.col("row").bitwiseXOR(F.col("first"))))
        every = checkpointed(parsed(docs, length, width, above, wanted))
        if width > 1:
            more, places = settled(every)
        else:
            more = recurring_windows(every)
        found = found.unionByName(more)
    # All windows of a trigger hold it, so they overlap.
    spans = found.groupBy("row", "trigger").agg(F.min("first").alias("start"), (F.max("last") + length).alias("end"))
    return spans.drop("trigger")


def without_repeats(docs: DataFrame, length: int = 400, words: int | None = None) -> DataFrame:
    """Cut every byte that a string of ``length`` bytes covers which also starts anywhere else.

    Returns ``doc`` (the other columns of ``docs``), ``kept`` (the bytes left), ``n_bytes,
    n_removed, n_spans`` for every row. Texts count as UTF-8 bytes, null as empty; strings lie
    within one text, may overlap, and are judged on the input. Repeated rows are repeats of
    each other and lose all strings long enough; null ids are rows like others. Strings are
    compared by 64-bit hashes. ``length`` is at least 32.

    With ``words``, shorter repeats count too: strings have ``WORD_BYTES * words`` bytes, if that is
    less, and a run of them is cut if it has ``length`` bytes or more than ``words`` words.
    """
    string = length if words is None else min(length, WORD_BYTES * words)
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("doc")
    docs = docs.select(others, F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("doc_id", "text").alias("row"))
    long = docs.where(F.octet_length("text") >= string).select("row", "text")
    spans = checkpointed(repeated_spans(long, string))
    affected = id_filter(spans.select("row").distinct())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            kept, removed, runs = [], [], []
            for text, found in zip(rows["text"].to_pylist(), rows["spans"].to_pylist(), strict=True):
                raw, out, at, joined = text.encode(), [], 0, []
                for start, end in sorted((s["start"], s["end"]) for s in found or ()):
                    if joined and start <= joined[-1][1]:
                        joined[-1][1] = max(joined[-1][1], end)
                    else:
                        joined.append([start, end])
                if words is not None:
                    joined = [(a, b) for a, b in joined if b - a >= length or len(raw[a:b].split()) > words]
                for start, end in joined:
                    out.append(raw[at:start])
                    at = end
                out.append(raw[at:])
                kept.append(b"".join(out))
                removed.append(len(raw) - len(kept[-1]))
                runs.append(len(joined))
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays(rows["doc"].chunks), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
                names=["doc", "kept", "n_removed", "n_spans"],
            )

    by_row = spans.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    hit = passing(docs, "row", affected).join(by_row, "row", "left").select("doc", "text", "spans")
    schema = StructType([hit.schema["doc"]]).add("kept", "binary").add("n_removed", "long").add("n_spans", "long")
    none = F.lit(0).cast("long")
    whole = passing(docs, "row", affected, wanted=False).select(
        "doc", F.col("text").cast("binary").alias("kept"), none.alias("n_removed"), none.alias("n_spans")
    )
    return hit.mapInArrow(cut, schema).unionByName(whole).withColumn("n_bytes", F.octet_length("kept") + F.col("n_removed"))


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document is text that recurs over 400 bytes, and a checksum of the rest."""
    return without_repeats(read_table(spark, base, "documents").select("doc_id", "text")).select(
        "doc.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
