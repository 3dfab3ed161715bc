"""How the tokens of two tokenizers correspond, over a whole corpus.

Documents are shuffled by their full text, so each distinct text is encoded and aligned once,
however many copies it has. Every pair of overlapping tokens is a link; links are counted over
the corpus with each text weighted by its copies, and each text's links are then measured by
those counts. At last the measures are joined to the documents by digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.llm.byte_bpe import ByteBpe, read_tokenizer
from streamlens.llm.common import SLICE_BYTES, ranges, text_slices
from streamlens.llm.pieces import SPACE, read_model
from streamlens.sources.tables import fresh_dir, read_table

ALIGNED = "digest binary, copies long, n_a long, n_b long, n_groups long, groups_sha256 string, links array<long>"
MEASURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
# Parts that the copies of one text are dealt to when they get its measures.
RUNS = 64
# Pair counts up to this number of rows (17 bytes each) go to every task; more are joined.
PAIRS_IN_TASKS = 2_000_000


class Spelling:
    """The bytes and the decimal digits that stand for each id of a vocabulary."""

    def __init__(self, pieces: list[bytes]) -> None:
        self.sizes = np.array([len(p) for p in pieces])
        self.starts, self.pool = np.cumsum(self.sizes) - self.sizes, np.frombuffer(b"".join(pieces), np.uint8)
        width = len(str(len(pieces)))
        text = "".join(str(i).rjust(width, "\0") + "," for i in range(len(pieces)))
        self.digits = np.frombuffer(text.encode(), np.uint8).reshape(-1, width + 1)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all ids, end to end."""
        return self.pool[ranges(self.starts[ids], self.sizes[ids])]


def sentencepiece_bytes(processor: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """Each piece's bytes: a word mark is a space, and a byte piece is its byte."""
    ids = range(processor.get_piece_size())
    return [
        bytes([int(processor.id_to_piece(i)[3:5], 16)]) if processor.is_byte(i) else processor.id_to_piece(i).replace(SPACE, " ").encode()
        for i in ids
    ]


def flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids end to end, and how many each list has."""
    sizes = np.array([len(x) for x in lists], np.int64)
    return np.fromiter(chain.from_iterable(lists), np.int64, int(sizes.sum())), sizes


def sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive stretches of ``values`` with the given sizes."""
    total = np.append(0, np.cumsum(values))
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


def aligned_groups(a: np.ndarray, b: np.ndarray, end_a: np.ndarray, end_b: np.ndarray, last: np.ndarray, of_a: Spelling, of_b: Spelling) -> tuple[np.ndarray, np.ndarray]:
    """Groups between common ends as ``a1,a2|b1;a3|b2``, end to end, and the bytes for each text.

    ``last`` holds the place where each text ends; both tokenizers have a token end there.
    """
    common = np.intersect1d(end_a, end_b, assume_unique=True)
    group_a, group_b = np.searchsorted(common, end_a), np.searchsorted(common, end_b)
    n_a, n_b = np.bincount(group_a, minlength=len(common)), np.bincount(group_b, minlength=len(common))
    at_a = np.arange(len(a)) + (np.cumsum(n_b) - n_b)[group_a]
    at_b = np.arange(len(b)) + np.cumsum(n_a)[group_b]
    width = max(of_a.digits.shape[1], of_b.digits.shape[1])
    out = np.zeros((len(a) + len(b), width), np.uint8)
    out[at_a, width - of_a.digits.shape[1] :] = of_a.digits[a]
    out[at_b, width - of_b.digits.shape[1] :] = of_b.digits[b]
    out[at_a[np.cumsum(n_a) - 1], -1] = ord("|")
    out[at_b[np.cumsum(n_b) - 1], -1] = ord(";")
    ends = at_b[np.searchsorted(end_b, last)]
    out[ends, -1] = 0
    used = np.append(0, np.cumsum(np.count_nonzero(out, axis=1))[ends])
    return out[out != 0], np.diff(used)


def align(texts: DataFrame, tokenizer_json: str, model: bytes) -> DataFrame:
    """Encode and align each text of ``text, copies``; see ``ALIGNED`` for the result.

    The byte-level tokenizer (a) gets the text after a space, as the other one (b) adds a space
    itself. A link ``a * pieces of b + b`` stands for two tokens with bytes in common.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, processor = ByteBpe(tokenizer_json, plain=True), sentencepiece.SentencePieceProcessor(model_proto=model)
        of_a, of_b = Spelling(encoder.pieces), Spelling(sentencepiece_bytes(processor))
        for rows in text_slices(batches, limit=SLICE_BYTES // 2):
            texts = rows["text"].to_pylist()
            spaced = [b" " + t.encode() if t else b"" for t in texts]
            a, n_a = flat([encoder.encode(" " + t) if t else [] for t in texts])
            b, n_b = flat([processor.encode(t) if t else [] for t in texts])
            size = np.array([len(t) for t in spaced], np.int64)
            start = np.cumsum(size) - size
            whole = np.frombuffer(b"".join(spaced), np.uint8)
            good = size > 0
            for ids, n, of in ((a, n_a, of_a), (b, n_b, of_b)):
                own = sums(of.sizes[ids], n)
                good &= own == size
                bytes_of = of.spell(ids[np.repeat(good, n)])
                same = bytes_of == whole[ranges(start[good], size[good])]
                good[good] = sums(same, size[good]) == size[good]
            a, b = a[np.repeat(good, n_a)], b[np.repeat(good, n_b)]
            n_a, n_b, size = n_a * good, n_b * good, size * good
            end_a, end_b = np.cumsum(of_a.sizes[a]), np.cumsum(of_b.sizes[b])
            # Each stretch between neighbouring ends, of either kind, is one link.
            kind = np.zeros(int(size.sum()) + 1, np.uint8)
            kind[end_a] = 1
            kind[end_b] |= 2
            stretch = np.flatnonzero(kind)
            kind = kind[stretch]
            links = a[np.cumsum(kind & 1) - (kind & 1)] * len(of_b.sizes) + b[np.cumsum(kind >> 1) - (kind >> 1)]
            last = np.cumsum(size)
            upto = np.searchsorted(stretch, last, side="right")
            groups_upto = np.append(0, np.cumsum(kind == 3))[upto]
            written, lengths = aligned_groups(a, b, end_a, end_b, last[good], of_a, of_b)
            view, digests, at = memoryview(written), [""] * len(rows), 0
            for i, n in zip(np.flatnonzero(good), lengths, strict=True):
                digests[i] = hashlib.sha256(view[at : at + n]).hexdigest()
                at += n
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([hashlib.sha256((t or "").encode()).digest() for t in texts], pa.binary()),
                    rows["copies"].combine_chunks(),
                    pa.array(n_a),
                    pa.array(n_b),
                    pa.array(np.diff(groups_upto, prepend=0)),
                    pa.array(digests, pa.string()),
                    pa.ListArray.from_arrays(pa.array(np.append(0, upto).astype(np.int32)), pa.array(links)),
                ],
                names=["digest", "copies", "n_a", "n_b", "n_groups", "groups_sha256", "links"],
            )

    return texts.select("text", "copies").mapInArrow(run, ALIGNED)


def pair_counts(aligned: DataFrame, pieces_b: int) -> DataFrame:
    """``link, n, best``: a pair's links over all documents, and whether no pair with its b token has more."""
    counts = aligned.select(F.explode("links").alias("link"), "copies").groupBy("link").agg(F.sum("copies").alias("n"))
    same = Window.partitionBy(F.col("link") % pieces_b)
    return counts.select("link", "n", (F.col("n") == F.max("n").over(same)).alias("best"))


def measured(aligned: DataFrame, counts: DataFrame, most: int) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` of each text's links in place of the links.

    Up to ``most`` pair counts are looked up inside the tasks; larger tables are joined, with
    the links of a pair that many texts hold dealt to several tasks.
    """
    own = [c for c in aligned.columns if c != "links"]
    if counts.limit(most + 1).count() <= most:
        table = counts.orderBy("link").toArrow()
        link, n, best = (table[c].to_numpy() for c in ("link", "n", "best"))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in text_slices(batches, "links"):
                lists = rows["links"].combine_chunks()
                at, sizes = np.searchsorted(link, lists.flatten().to_numpy()), lists.value_lengths().to_numpy()
                extra = [pa.array(sums(best[at].astype(np.int64), sizes)), pa.array(sums(n[at], sizes))]
                yield pa.RecordBatch.from_arrays([*(rows[c].combine_chunks() for c in own), *extra], names=[*own, "n_best", "count_sum"])

        kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in aligned.schema if f.name != "links")
        return aligned.select(*own, "links").mapInArrow(run, f"{kinds}, n_best long, count_sum long")
    part = F.pmod(F.xxhash64("digest"), F.lit(RUNS))
    held = aligned.select("digest", F.explode("links").alias("link")).groupBy("digest", "link").agg(F.count("*").alias("times"))
    copied = counts.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(RUNS - 1))))
    found = held.withColumn("part", part).join(copied, ["link", "part"])
    totals = found.groupBy("digest").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum")
    )
    return aligned.select(*own).join(totals, "digest", "left").fillna(0, ["n_best", "count_sum"])


def token_correspondence(docs: DataFrame, tokenizer_json: str, model: bytes, most: int = PAIRS_IN_TASKS) -> DataFrame:
    """How two tokenizers' tokens of each document correspond.

    Returns for each row of ``docs``: ``doc_id``, its tokens (``n_a, n_b``), groups between
    common token ends (``n_groups``), overlapping token pairs (``n_links``), those whose pair is
    the b token's most frequent in the corpus (``n_best``), the summed corpus counts of all its
    pairs (``count_sum``), and a digest of the groups. Null and empty texts, and those that one
    tokenizer doesn't restore byte for byte, have no tokens: zeros and an empty digest. Repeated
    rows and null ids are kept and counted; other columns are ignored; no rows give no rows.
    """
    spark, path = docs.sparkSession, fresh_dir(docs.sparkSession, "aligned-texts")
    align(docs.groupBy("text").agg(F.count("*").alias("copies")), tokenizer_json, model).write.parquet(path)
    aligned = spark.read.schema(ALIGNED).parquet(path)
    counted = fresh_dir(spark, "pair-counts")
    pieces_b = sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size()
    pair_counts(aligned, pieces_b).write.parquet(counted)
    texts = measured(aligned, spark.read.parquet(counted), most).withColumn("n_links", F.col("n_a") + F.col("n_b") - F.col("n_groups"))
    # A null and an empty text have the same digest and the same measures.
    texts = texts.dropDuplicates(["digest"]).select("digest", *MEASURES, "groups_sha256")
    rows = docs.select(
        "doc_id", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"), F.pmod(F.xxhash64("doc_id"), F.lit(RUNS)).alias("run")
    )
    return rows.join(rows.select("digest", "run").distinct().join(texts, "digest"), ["digest", "run"]).select("doc_id", *MEASURES, "groups_sha256")


def document_token_links(spark: SparkSession, base: str) -> DataFrame:
    """Every document's token correspondence between the byte-level and the SentencePiece vocabulary."""
    return token_correspondence(read_table(spark, base, "documents"), read_tokenizer(), read_model())
