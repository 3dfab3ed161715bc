"""Mixture-controlled packing of tokenised documents into fixed-length sequences.

Sources are queues. Every window of ``window`` sequences takes from each queue the tokens
its target share asks for; what rounding leaves a queue short is its deficit, which the next
window pays back. Summed over windows the deficits have a closed form: after window ``w`` of
a mixture with ``total`` tokens, the queues up to and including one that ends at ``hi`` have
given ``floor(hi * w * size / total)`` tokens. So any task can place any document without
running the windows before it, and deficits carry across partitions for free.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.llm.byte_bpe import ByteBpe, read_tokenizer
from streamlens.llm.common import text_slices
from streamlens.sources.tables import broadcast_checked, fresh_dir, read_table

TOKENS = "part int, queue string, part_start long, doc_id long, n_tokens long, ids binary"
PIECES = "doc_id long, queue string, start long, ids binary, doc_tokens long, sequence_id long, offset long"


def tokenised(docs: DataFrame, tokenizer_json: str, end_id: int) -> DataFrame:
    """Token ids per document, with each document's place in its task's part of the source queue."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteBpe(tokenizer_json)
        part, given = TaskContext.get().partitionId(), {}
        for rows in text_slices(batches):
            ids = [
                np.array([*encoder.encode(t or ""), end_id], "<u4").tobytes()
                for t in rows["text"].to_pylist()
            ]
            sizes, starts = [len(x) // 4 for x in ids], []
            queues = rows["source"].to_pylist()
            for q, n in zip(queues, sizes, strict=True):
                starts.append(given.get(q, 0))
                given[q] = starts[-1] + n
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([part] * len(ids), pa.int32()),
                    pa.array(queues, pa.string()),
                    pa.array(starts, pa.int64()),
                    rows["doc_id"].combine_chunks().cast(pa.int64()),
                    pa.array(sizes, pa.int64()),
                    pa.array(ids, pa.binary()),
                ],
                names=["part", "queue", "part_start", "doc_id", "n_tokens", "ids"],
            )

    return docs.select("doc_id", "text", F.col("source").cast("string")).mapInArrow(encode, TOKENS)


def mixtures(totals: dict[str | None, int], targets: dict[str | None, float] | None) -> list[dict]:
    """Split the queues into mixtures that each keep one set of shares.

    Without ``targets`` the shares are the queues' own sizes and one mixture holds all. With
    them, a mixture ends when a queue runs dry; the queues left share on. Queues without a
    target come last. Each entry gives a queue's slice ``[first, last)``, its bounds
    ``lo, hi`` among the mixture's ``total`` tokens and the mixture's place ``base``.
    """
    left, taken, out, base = {q: n for q, n in totals.items() if n}, {}, [], 0
    while left:
        shares = {q: w for q, w in (targets or {}).items() if q in left and w > 0}
        if shares:
            rounds = min(left[q] / w for q, w in shares.items())
            given = {q: min(left[q], round(rounds * w)) for q, w in shares.items()}
            dry = min(shares, key=lambda q: left[q] / shares[q])
            given[dry] = left[dry]
        else:
            given = dict(left)
        lo, total = 0, sum(given.values())
        for q in sorted(given, key=lambda q: (q is not None, q)):
            first = taken.get(q, 0)
            if given[q]:
                out.append({"queue": q, "first": first, "last": first + given[q], "lo": lo, "hi": lo + given[q], "total": total, "base": base})
            lo, taken[q] = lo + given[q], first + given[q]
            left[q] -= given[q]
        left = {q: n for q, n in left.items() if n}
        base += total
    return out


def places(start: int, end: int, share: dict, size: int) -> Iterator[tuple[int, int, int]]:
    """Runs ``(start, end, position)`` of queue tokens [start, end) within one mixture."""
    lo, hi, total = share["lo"], share["hi"], share["total"]
    x, stop = max(start, share["first"]) - share["first"], min(end, share["last"]) - share["first"]
    if x >= stop:
        return

    def given(w: int) -> tuple[int, int]:
        """Tokens that the queues before this one, and this one, have given before window ``w``."""
        filled = min(w * size, total)
        before = lo * filled // total
        return before, hi * filled // total - before

    w = x * total // ((hi - lo) * size)
    while given(w)[1] > x:
        w -= 1
    while x < stop:
        while given(w + 1)[1] <= x:
            w += 1
        (before, own), (before_next, own_next) = given(w), given(w + 1)
        upto = min(stop, own_next)
        at = share["base"] + w * size + (before_next - before) + x - own
        yield share["first"] + x, share["first"] + upto, at
        x = upto


def pack(
    docs: DataFrame,
    tokenizer_json: str,
    length: int = 1024,
    window: int = 64,
    end_id: int = 0,
    targets: dict[str | None, float] | None = None,
) -> DataFrame:
    """Pack every document's tokens into sequences of ``length`` tokens.

    A document is its token ids followed by ``end_id``; null and empty texts are ``end_id``
    alone. ``source`` names a document's queue (null is a queue too) and ``targets`` the
    queues' shares; by default all queues run out together. Returns one row per piece:
    ``doc_id, queue, start, ids (little-endian 32-bit), doc_tokens, sequence_id, offset``.
    Pieces cover each token once and fill all sequences but the last without a gap. Rows that
    repeat are packed as often as they occur; a null id stays null; other columns are ignored.
    One row per source is collected to the driver.
    """
    spark, size = docs.sparkSession, length * window
    path = fresh_dir(spark, "tokens")
    tokenised(docs, tokenizer_json, end_id).write.parquet(path)
    tokens = spark.read.schema(TOKENS).parquet(path)
    parts = tokens.groupBy("queue", "part").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("queue", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("queue_start"))
    totals = {r["queue"]: r["n"] for r in parts.groupBy("queue").agg(F.sum("n").alias("n")).collect()}
    shares: dict[str | None, list[dict]] = {}
    for share in mixtures(totals, targets):
        shares.setdefault(share["queue"], []).append(share)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "queue", "start", "ids", "doc_tokens", "sequence_id", "offset"]
        types = [pa.int64(), pa.string(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        for rows in text_slices(batches, "ids"):
            out = []
            for queue, first, doc_id, n, ids in zip(*(rows[c].to_pylist() for c in ("queue", "first", "doc_id", "n_tokens", "ids")), strict=True):
                for share in shares[queue]:
                    for start, end, at in places(first, first + n, share, size):
                        while start < end:
                            step = min(end - start, length - at % length)
                            a = start - first
                            out.append((doc_id, queue, a, ids[4 * a : 4 * (a + step)], n, at // length, at % length))
                            start, at = start + step, at + step
            columns = zip(*out, strict=True) if out else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    placed = tokens.join(
        broadcast_checked(starts.withColumnsRenamed({"queue": "q", "part": "p"})),
        F.col("queue").eqNullSafe(F.col("q")) & (F.col("part") == F.col("p")),
    )
    return placed.select("queue", (F.col("queue_start") + F.col("part_start")).alias("first"), "doc_id", "n_tokens", "ids").mapInArrow(cut, PIECES)


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens, with a checksum of its ids."""
    return piece_digests(pack(read_table(spark, base, "documents"), read_tokenizer()))


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Pieces with their ids replaced by a length and a CRC-32."""
    return pieces.select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
