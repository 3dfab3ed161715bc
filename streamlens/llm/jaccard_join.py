"""Similarity join of documents by the Jaccard similarity of their word shingles.

The join is size-aware. In one order of all shingles, rare ones first, two similar sets share
shingles among their first few. Small (light) sets are indexed under all pairs of these first
shingles; large (heavy) sets scan the inverted lists of single ones. The boundary between
them is the size at which both together cost least.

Lists are joined in rounds. A round compares every entry with a few leaders of its list, links
what is similar, and later rounds skip what is linked already; the last one compares all that
is left. So a large group of near copies ends as one component without all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm.common import checkpointed, id_filter, in_few_tasks, may_pass, merged, packed_rows, text_slices
from streamlens.llm.components import components
from streamlens.llm.shingles import mix, shingle_sets, shingles
from streamlens.sources.tables import read_table

# Text bytes that one vectorised step works on.
STEP_BYTES = 1_000_000
# Shingle counts are kept by the leading bits of the hash: 4 MB for any corpus. With fewer, frequent
# shingles hide among the many rare ones of a slot, and lists get longer.
COUNT_BITS = 22
# The counts that each byte of the table stands for.
COUNTS = np.exp2(np.arange(256) / 8) - 1
# Sets up to this size may be light.
LIGHT = 64
# Longer texts are left out when costs are estimated, as their sets are rarely light.
LIGHT_BYTES = 1024
# Words of 64 bits in a set's parity sketch.
SKETCH = 8
# The same for the wider sketch that candidates must pass before whole sets are moved.
WIDE = 64
# Slots of parity sketches that are counted at once, as very many short texts fit in a slice.
SLOTS = 2**19
# Leaders that each list entry is compared with, by round, before the last round takes all.
LEADERS = (1, 32)
# Likely partners in one component that a node is compared with in such a round.
PARTNERS = 8


def slot(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def shingle_counts(docs: DataFrame, size: int) -> np.ndarray:
    """How many shingles of the whole corpus fall in each slot, as a place in ``COUNTS``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2**COUNT_BITS, np.uint32)
        for rows in text_slices(batches, limit=STEP_BYTES):
            np.add.at(total, slot(shingles(rows["text"], size)[0]), np.uint32(1))
        yield packed_rows("counts", [total])

    total = merged(in_few_tasks(docs.select("text")).mapInArrow(count, "counts binary"), np.add, "u4")
    if total is None:
        return np.zeros(2**COUNT_BITS, np.uint8)
    return np.minimum(255, np.round(8 * np.log2(1.0 + total))).astype(np.uint8)


def first_shingles(values: np.ndarray, counts: np.ndarray, percent: int, shared: int) -> np.ndarray:
    """The shingles, rarest first, of which any similar set has at least ``shared``."""
    n = len(values)
    size = n + (-percent * n // 100) + shared
    return values[np.lexsort((values, counts[slot(values)]))[:size]]


def pair_keys(first: np.ndarray) -> np.ndarray:
    """A key for each pair of ``first``."""
    i, j = np.triu_indices(len(first), 1)
    return mix(first[i] * np.uint64(3) + mix(first[j]))


def light_boundary(docs: DataFrame, counts: np.ndarray, size: int, percent: int) -> int:
    """The set size up to which indexing pairs of shingles costs less than scanning lists."""
    expected = COUNTS[counts].mean()

    def cost(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, LIGHT + 1))
        for rows in text_slices(batches, limit=STEP_BYTES):
            values, starts = shingle_sets(rows["text"], size)
            for n, lo in zip(np.diff(starts), starts, strict=False):
                if 0 < n <= LIGHT:
                    first = first_shingles(values[lo : lo + n], counts, percent, 1)
                    pairs = (len(first) + 1) * len(first) // 2
                    total[:, n] += pairs, len(first) + np.maximum(0, COUNTS[counts[slot(first)]] - 2 * expected).sum()
        yield packed_rows("cost", [total.ravel()])

    short = docs.select("text").where(F.octet_length("text") <= LIGHT_BYTES)
    total = merged(in_few_tasks(short).mapInArrow(cost, "cost binary"), np.add, "f8")
    if total is None:
        return 0
    pairs, lists = total.reshape(2, -1)
    # Light sets near the boundary are in the lists too, for the heavy ones to find.
    costs = [pairs[: x + 1].sum() + lists[-(-percent * (x + 1) // 100) :].sum() for x in range(LIGHT + 1)]
    return int(np.argmin(costs))


def nodes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of each whole set, the same for equal sets."""
    sums = np.append(np.uint64(0), np.cumsum(mix(values + np.uint64(1)), dtype=np.uint64))
    return mix(sums[starts[1:]] - sums[starts[:-1]] + np.diff(starts).astype(np.uint64)).view(np.int64)


def parity(values: np.ndarray, starts: np.ndarray, words: int) -> np.ndarray:
    """For each set and each of 64 * ``words`` slots, whether an odd number of shingles falls in it."""
    n, width = len(starts) - 1, 64 * words
    out, step = np.empty((n, words), np.int64), SLOTS // width
    for lo in range(0, n, step):
        some = starts[lo : lo + step + 1]
        cell = np.repeat(np.arange(len(some) - 1), np.diff(some)) * width + (values[some[0] : some[-1]] % np.uint64(width)).astype(np.int64)
        odd = np.bincount(cell, minlength=(len(some) - 1) * width) & 1
        out[lo : lo + step] = np.packbits(odd.astype(bool).reshape(-1, width), axis=1).view(np.int64)
    return out


def indexed(docs: DataFrame, counts: np.ndarray, boundary: int, size: int, percent: int) -> DataFrame:
    """Each document's set as ``node`` (its hash), size ``n``, parity sketch and index ``keys``."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, limit=STEP_BYTES):
            values, starts = shingle_sets(rows["text"], size)
            sizes = np.diff(starts)
            sketch = parity(values, starts, SKETCH)
            keys = []
            for n, lo in zip(sizes, starts, strict=False):
                own = []
                # Below this size only equal sets are similar, and those share a node.
                if 100 * n >= percent * (n + 1):
                    own_values = values[lo : lo + n]
                    if n <= boundary:
                        own.append(pair_keys(first_shingles(own_values, counts, percent, 2)))
                    if 100 * n >= percent * (boundary + 1):
                        own.append(first_shingles(own_values, counts, percent, 1))
                keys.append(np.concatenate(own).view(np.int64) if own else np.zeros(0, np.int64))
            offsets = np.append(0, np.cumsum([len(k) for k in keys])).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.concat_arrays(rows["doc_id"].chunks),
                    pa.array(nodes(values, starts)),
                    pa.array(sizes),
                    *[pa.array(np.ascontiguousarray(sketch[:, k])) for k in range(SKETCH)],
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(keys))),
                ],
                names=["doc_id", "node", "n", *[f"s{k}" for k in range(SKETCH)], "keys"],
            )

    sketch = "".join(f"s{k} long, " for k in range(SKETCH))
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, f"doc_id long, node long, n long, {sketch}keys array<long>")


def shared_lists(index: DataFrame) -> DataFrame:
    """Entries ``key, node`` of the lists that more than one distinct set is in.

    Near copies share most of their keys, so many lists have the same members; one of them is
    kept. Members are compared by number, smallest, largest and the sum of their hashes, in which
    repeated rows don't cancel out.
    """
    keys = index.select(F.explode("keys").alias("key"), "node", F.xxhash64("node", "doc_id").alias("member"))
    # Halves of the hashes, as a sum of whole ones can overflow.
    halves = F.struct(F.sum(F.col("member").bitwiseAND(F.lit(2**32 - 1))).alias("lower"), F.sum(F.shiftright("member", 32)).alias("upper"))
    members = keys.groupBy("key").agg(
        F.min("node").alias("low"), F.max("node").alias("high"), halves.alias("all"), F.count("*").alias("size")
    )
    shared = members.where("low != high").groupBy("low", "high", "all", "size").agg(F.min("key").alias("key"))
    shared = checkpointed(shared.select("key"))
    passing = id_filter(shared)

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["keys"]
            key = lists.flatten().to_numpy(zero_copy_only=False)
            keep = may_pass(passing, key)
            node = batch["node"].to_numpy()[pa.compute.list_parent_indices(lists).to_numpy(zero_copy_only=False)]
            yield pa.RecordBatch.from_arrays([pa.array(key[keep]), pa.array(node[keep])], names=["key", "node"])

    found = index.select("node", "keys").mapInArrow(entries, "key long, node long").distinct()
    return found.join(shared, "key", "left_semi")


def pack_set(values: np.ndarray) -> bytes:
    """A set's shingles as the leading 40 bits of their hashes."""
    return (values >> np.uint64(32)).astype("<u4").tobytes() + (values >> np.uint64(24)).astype("u1").tobytes()


def unpack_set(packed: bytes) -> np.ndarray:
    """The 40-bit hashes of a packed set."""
    n = len(packed) // 5
    return (np.frombuffer(packed, "<u4", n).astype(np.int64) << 8) | np.frombuffer(packed, "u1", n, 4 * n)


def owned_sets(docs: DataFrame, owners: DataFrame, size: int, whole: bool) -> DataFrame:
    """``node, n, data`` for every node in ``owners`` (``doc_id, node``) and few others, from the texts of these documents.

    ``data`` is the whole set or its wide sketch. A node that has several documents may come more than once.
    """
    wanted, needed = id_filter(owners.select("doc_id").dropna()), id_filter(owners.select("node"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, limit=STEP_BYTES):
            ids = rows["doc_id"].to_numpy()
            known = ~np.isnan(ids) if ids.dtype.kind == "f" else np.ones(len(ids), bool)
            rows = rows.filter(pa.array(~known | may_pass(wanted, np.where(known, ids, 0).astype(np.int64))))
            if len(rows):
                values, starts = shingle_sets(rows["text"], size)
                if whole:
                    data = [pack_set(values[a:b]) for a, b in zip(starts, starts[1:], strict=False)]
                else:
                    data = [row.tobytes() for row in parity(values, starts, WIDE)]
                node = nodes(values, starts)
                sets = pa.RecordBatch.from_arrays([pa.array(node), pa.array(np.diff(starts)), pa.array(data, pa.binary())], names=["node", "n", "data"])
                yield sets.filter(pa.array(may_pass(needed, node)))

    return docs.mapInArrow(measure, "node long, n long, data binary")


def candidates(
    lists: DataFrame, details: DataFrame, labels: DataFrame | None, leaders: int | None, percent: int
) -> DataFrame:
    """Node pairs ``a, b`` that share a list, may be similar and aren't linked yet.

    With ``leaders``, an entry meets only so many others of its list, and each node keeps up to
    ``PARTNERS`` of the likeliest in each component: at the edge of a group, sketches alone don't
    tell which member is similar. Without ``leaders``, all pairs are returned.
    """
    if labels is None:
        details = details.withColumn("group", F.col("node"))
    else:
        details = details.join(labels, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component")
        grouped = lists.join(details.select("node", "group"), "node")
        unsettled = grouped.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high")
        lists = checkpointed(lists.join(unsettled.select("key"), "key", "left_semi"))
    full = lists.join(details, "node")
    apart = (F.col("a.key") == F.col("b.key")) & (F.col("a.group") != F.col("b.group")) & may_be_similar(percent)
    if leaders is None:
        pairs = full.alias("a").join(full.alias("b"), apart & (F.col("a.node") < F.col("b.node")))
        return pairs.select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()
    # At first all lists of a group should have the same leader; later, different ones show a node more of the group.
    order = F.xxhash64("node") if labels is None else F.xxhash64("node", "key")
    chosen = lists.groupBy("key", F.pmod(order, F.lit(leaders)).alias("part")).agg(F.min_by("node", order).alias("node"))
    pairs = full.alias("a").join(chosen.join(details, "node").alias("b"), apart)
    share = differing() / (F.col("a.n") + F.col("b.n"))
    part = F.pmod(F.xxhash64("b.node"), F.lit(PARTNERS)).alias("part")
    pairs = pairs.select(F.col("a.node").alias("a"), F.col("b.node").alias("b"), F.col("b.group").alias("group"), part, share.alias("differ"))
    return pairs.groupBy("a", "group", "part").agg(F.min_by("b", "differ").alias("b")).select("a", "b").distinct()


def differing() -> Column:
    """Bits in which the parity sketches of rows ``a`` and ``b`` differ; the sets differ in as many shingles at least."""
    return sum((F.bit_count(F.col(f"a.s{k}").bitwiseXOR(F.col(f"b.s{k}"))) for k in range(SKETCH)), F.lit(0))


def may_be_similar(percent: int) -> Column:
    """Whether sizes and parity sketches of rows ``a`` and ``b`` allow a similarity of ``percent``."""
    n, m = F.col("a.n"), F.col("b.n")
    return (100 * n >= percent * m) & (100 * m >= percent * n) & ((100 + percent) * differing() <= (100 - percent) * (n + m))


def paired(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """The rows of ``sets`` whose node is in the pairs ``a, b``, and few others, without a shuffle."""
    wanted = id_filter(pairs.select(F.explode(F.array("a", "b"))))

    def needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_pass(wanted, batch["node"].to_numpy())))

    return sets.mapInArrow(needed, sets.schema)


def similar(pairs: DataFrame, sketches: DataFrame, docs: DataFrame, owners: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the node pairs ``a, b`` whose whole sets have at least ``percent`` similarity.

    Wide sketches rule out most pairs; whole sets are made from the texts of the others only.
    """
    pairs = checkpointed(pairs)

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint64).reshape(-1, WIDE) for c in ("x", "y"))
            differ = np.bitwise_count(x ^ y).sum(1, dtype=np.int64)
            keep = (100 + percent) * differ <= (100 - percent) * batch["n"].to_numpy()
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    some = paired(sketches, pairs)
    x, y = some.toDF("a", "n_a", "x"), some.toDF("b", "n_b", "y")
    sketched = pairs.join(x, "a").join(y, "b").select("a", "b", (F.col("n_a") + F.col("n_b")).alias("n"), "x", "y")
    pairs = checkpointed(sketched.mapInArrow(near, "a long, b long"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"], batch["y"], strict=True):
                both = np.concatenate([unpack_set(x.as_py()), unpack_set(y.as_py())])
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    ends = checkpointed(owners.join(ends, "node", "left_semi").select("doc_id", "node"))
    some = checkpointed(owned_sets(docs, ends, size, whole=True).select("node", "data").dropDuplicates(["node"]))
    x, y = some.toDF("a", "x"), some.toDF("b", "y")
    return pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(compare, "a long, b long")


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` / 100.

    A document's set holds its distinct shingles of ``size`` words (white space separates words,
    A-Z equal a-z). Returns one row per row of ``docs``: ``doc_id, n_shingles, component_id``,
    the smallest ``doc_id`` that links reach. Texts that are null or without words have no
    shingles and no links. Repeated rows are kept; a null id is in its group but never names
    it; other columns are ignored. Shingles are
    indexed by 64-bit and compared by 40-bit hashes.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    counts = shingle_counts(docs, size)
    boundary = light_boundary(docs, counts, size, percent)
    index = checkpointed(indexed(docs, counts, boundary, size, percent))
    lists = checkpointed(shared_lists(index))
    listed = lists.select("node").distinct()
    owners = checkpointed(index.select("doc_id", "node").join(listed, "node").groupBy("node").agg(F.min("doc_id").alias("doc_id")))
    sketches = checkpointed(owned_sets(docs, owners, size, whole=False).dropDuplicates(["node"]))
    details = checkpointed(index.drop("doc_id", "keys").dropDuplicates(["node"]).join(listed, "node", "left_semi"))
    links, labels = None, None
    for leaders in (*LEADERS, None):
        found = similar(candidates(lists, details, labels, leaders, percent), sketches, docs, owners, size, percent)
        # Links are small, and each round would add its partitions to those before.
        links = in_few_tasks(checkpointed(found if links is None else links.unionByName(found)))
        labels = components(links)
    group = F.coalesce("component", "node")
    grouped = index.select("doc_id", "node", "n").join(labels, "node", "left").withColumn("group", F.when(F.col("n") > 0, group))
    names = grouped.groupBy("group").agg(F.min("doc_id").alias("first"))
    return grouped.join(names, "group", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("first", "doc_id").alias("component_id")
    )


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of near copies among all documents: 85 % of their four-word shingles are the same."""
    return similar_groups(read_table(spark, base, "documents"), size=4, percent=85)
