"""Merkle manifest of a dataset, with a proof for every row.

Each row is a leaf. The leaves of one source form a tree in which every ``WAYS`` neighbours
become their digest, level by level; the roots of the sources form another tree, whose root
stands for the dataset. A row's proof holds the siblings on its way to that root.

Neighbouring leaves share most of their way. So they are proved together, up to ``UNIT`` at a
time: one task works out the smallest set of nodes that can't be derived from its own leaves,
fetches those once, derives the rest, and expands each leaf's proof from what it then holds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.llm.common import checkpointed
from streamlens.operators.scan import ordered_parts
from streamlens.sources.tables import broadcast_checked, fresh_dir

# Neighbours that become one node, and levels that one task climbs within a block of neighbours.
WAYS, LEVELS = 3, 8
# Bits of the number of leaves that are proved together.
UNIT_BITS = 13
# The tree over all sources; sources have numbers from 0.
TOP = -1
# Bits of a node's place within its level.
PLACE_BITS = 44

NODES = "tree long, level int, place long, size long, digest string"
PROOFS = "leaf string, subroot string, root string, proof string, folded_root string, place long, size long, tree long, trees long"


def row_digest(*values: Column) -> Column:
    """SHA-256 over a row's values, each as ``-`` if null, else its number of UTF-8 bytes, ``:`` and its text."""
    texts = [v.cast("string") for v in values]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields), 256)


def digest(parts: list[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def numbered_leaves(leaves: DataFrame) -> DataFrame:
    """``leaves`` with their ``unit``, source number ``tree`` of ``trees``, and ``place`` among the source's ``size`` leaves."""
    stored, parts = ordered_parts(leaves, "source", ["doc_id", "leaf"])
    names, starts = ordered_parts(parts.select("source").distinct().withColumn("all", F.lit(0)), "all", ["source"])
    starts = starts.select(F.col("part").alias("p"), "first", "before", F.col("size").alias("trees"))
    sources = names.join(broadcast_checked(starts), F.col("part") == F.col("p")).select(
        F.col("source").alias("name"), (F.col("before") + F.col("at") - F.col("first")).alias("tree"), "trees"
    )
    parts = parts.join(sources, F.col("source").eqNullSafe(F.col("name"))).drop("name").withColumnsRenamed({"source": "s", "part": "p"})
    return stored.join(broadcast_checked(checkpointed(parts)), F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p"))).select(
        *leaves.columns,
        F.shiftright("at", UNIT_BITS).alias("unit"),
        "tree",
        "trees",
        (F.col("before") + F.col("at") - F.col("first")).alias("place"),
        "size",
    )


def runs(tree: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Where each run of siblings begins among sorted nodes, and the end of the last."""
    above = place // WAYS
    new = np.flatnonzero((np.diff(tree) != 0) | (np.diff(above) != 0)) + 1
    return np.concatenate([[0], new, [len(tree)]]) if len(tree) else np.zeros(1, np.int64)


def nodes_above(leaves: DataFrame) -> DataFrame:
    """All nodes above ``tree, place, size, digest``, a forest's lowest level, up to its roots (``NODES``).

    Tasks climb ``LEVELS`` levels at a time in blocks of neighbours, so their memory is bounded
    and a forest of any height takes few rounds. Each round is written to the shared folder.
    """
    spark, block = leaves.sparkSession, WAYS**LEVELS

    def climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in chain_last(batches):
            table = pa.table(batch) if batch is not None else None
            if rest is not None:
                table = rest if table is None else pa.concat_tables([rest, table])
            if table is None or not len(table):
                continue
            tree, place, size = (table[c].to_numpy() for c in ("tree", "place", "size"))
            cut = len(table)
            if batch is not None:  # the last block may go on in the next batch
                same = (tree == tree[-1]) & (place // block == place[-1] // block)
                cut = int(np.argmax(same))
            rest = table.slice(cut)
            tree, place, size, digests = tree[:cut], place[:cut], size[:cut], table["digest"].slice(0, cut).to_pylist()
            for level in range(1, LEVELS + 1):
                going = np.flatnonzero(size > 1)
                digests = [digests[i] for i in going]
                tree, place, size = tree[going], place[going], size[going]
                if not len(tree):
                    break
                cuts = runs(tree, place)
                digests = [digest(digests[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
                first = cuts[:-1]
                tree, place, size = tree[first], place[first] // WAYS, -(-size[first] // WAYS)
                columns = [tree, np.full(len(tree), level, np.int32), place, size, digests]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["tree", "level", "place", "size", "digest"])

    found, base = None, 0
    lowest = leaves.where("size > 1")
    while not lowest.isEmpty():
        path = fresh_dir(spark, "nodes")
        blocks = lowest.select("tree", "place", "size", "digest", F.floor(F.col("place") / block).alias("block")).repartition("tree", "block")
        rows = blocks.drop("block").sortWithinPartitions("tree", "place").mapInArrow(climb, NODES)
        rows.withColumn("level", F.col("level") + base).write.parquet(path)
        nodes = spark.read.schema(NODES).parquet(path)
        found = nodes if found is None else found.unionByName(nodes)
        base += LEVELS
        lowest = nodes.where((F.col("level") == base) & (F.col("size") > 1))
    return spark.createDataFrame([], NODES) if found is None else found


def chain_last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    """All batches, then None."""
    yield from batches
    yield None


def missing_nodes(tree: np.ndarray, place: np.ndarray, size: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per level the siblings (``level, tree, place``) that sorted leaves need and can't derive."""
    level = 0
    while (going := size > 1).any():
        tree, place, size = tree[going], place[going], size[going]
        first = runs(tree, place)[:-1]
        parent, of, count = place[first] // WAYS, tree[first], size[first]
        every = (parent[:, None] * WAYS + np.arange(WAYS)).ravel()
        names, code = np.unique(of, return_inverse=True)
        wanted = np.repeat(code, WAYS) << PLACE_BITS | every
        known = np.searchsorted(names, tree) << PLACE_BITS | place
        lacking = (every < np.repeat(count, WAYS)) & ~np.isin(wanted, known)
        yield level, np.repeat(of, WAYS)[lacking], every[lacking]
        tree, place, size, level = of, parent, -(-count // WAYS), level + 1


def needed(table: pa.Table) -> pa.Table:
    """The nodes that one unit of leaves has to fetch: siblings in its sources' trees and above, and the root."""
    table = table.sort_by([("tree", "ascending"), ("place", "ascending")])
    tree, place, size = (table[c].to_numpy() for c in ("tree", "place", "size"))
    trees, own = int(table["trees"][0].as_py()), np.unique(tree)
    found = [*missing_nodes(tree, place, size)]
    found += missing_nodes(np.full(len(own), TOP), own, np.full(len(own), trees))
    found.append((height(trees), np.array([TOP]), np.array([0])))
    columns = {
        "unit": np.full(sum(len(t) for _, t, _ in found), table["unit"][0].as_py()),
        "tree": np.concatenate([t for _, t, _ in found]),
        "level": np.concatenate([np.full(len(t), level, np.int32) for level, t, _ in found]),
        "place": np.concatenate([p for _, _, p in found]),
    }
    return pa.table(columns)


def height(size: int) -> int:
    """Levels above a tree's ``size`` leaves."""
    levels = 0
    while size > 1:
        size, levels = -(-size // WAYS), levels + 1
    return levels


class Branches:
    """The nodes that one unit holds, each with its siblings and the node above it; leaves come first."""

    def __init__(self, digests: list[str], fetched: dict[tuple[int, int, int], str]) -> None:
        self.digests, self.fetched = digests, fetched
        self.left, self.right, self.up = [""] * len(digests), [""] * len(digests), [-1] * len(digests)

    def climb(self, ids: np.ndarray, tree: np.ndarray, place: np.ndarray, size: np.ndarray) -> dict[int, int]:
        """Derive all nodes above sorted nodes; returns each tree's root."""
        tops, level = {}, 0
        while len(ids):
            done = size == 1
            tops |= dict(zip(tree[done].tolist(), ids[done].tolist(), strict=True))
            ids, tree, place, size = ids[~done], tree[~done], place[~done], size[~done]
            cuts, above = runs(tree, place), []
            for a, b in zip(cuts, cuts[1:], strict=False):
                t, first, n = int(tree[a]), int(place[a]) // WAYS * WAYS, int(size[a])
                own = dict(zip(place[a:b].tolist(), ids[a:b].tolist(), strict=True))
                run = [self.digests[own[p]] if p in own else self.fetched[t, level, p] for p in range(first, min(first + WAYS, n))]
                for p, i in own.items():
                    self.left[i], self.right[i], self.up[i] = "".join(run[: p - first]), "".join(run[p - first + 1 :]), len(self.digests)
                above.append(len(self.digests))
                self.digests.append(digest(run))
                self.left.append("")
                self.right.append("")
                self.up.append(-1)
            first = cuts[:-1] if len(ids) else cuts[:0]
            ids, tree, place, size, level = np.array(above, np.int64), tree[first], place[first] // WAYS, -(-size[first] // WAYS), level + 1
        return tops

    def proofs(self) -> list[str]:
        """Each node's siblings on its way to the root, end to end."""
        out = [""] * len(self.digests)
        for i in range(len(out) - 1, -1, -1):
            if self.up[i] >= 0:
                out[i] = self.left[i] + self.right[i] + out[self.up[i]]
        return out

    def fold(self, i: int, value: str) -> str:
        """The root that follows if node ``i`` had the digest ``value``."""
        while self.up[i] >= 0:
            value, i = digest([self.left[i], value, self.right[i]]), self.up[i]
        return value


def proved(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
    """One unit's proofs, from its leaves and the nodes fetched for it."""
    leaves = leaves.sort_by([("tree", "ascending"), ("place", "ascending")])
    tree, place, size = (leaves[c].to_numpy() for c in ("tree", "place", "size"))
    names = zip(*(fetched[c].to_pylist() for c in ("tree", "level", "place")), strict=True)
    given, trees = dict(zip(names, fetched["digest"].to_pylist(), strict=True)), int(leaves["trees"][0].as_py())
    branches = Branches(leaves["leaf"].to_pylist(), given)
    tops = branches.climb(np.arange(len(leaves)), tree, place, size)
    own = np.array(sorted(tops))
    branches.climb(np.array([tops[t] for t in own.tolist()]), np.full(len(own), TOP), own, np.full(len(own), trees))
    columns = {
        "doc_id": leaves["doc_id"],
        "leaf": leaves["leaf"],
        "subroot": [branches.digests[tops[t]] for t in tree.tolist()],
        "root": [given[TOP, height(trees), 0]] * len(leaves),
        "proof": branches.proofs()[: len(leaves)],
        "folded_root": [branches.fold(i, value) for i, value in enumerate(leaves["received"].to_pylist())],
        **{c: leaves[c] for c in ("place", "size", "tree", "trees")},
    }
    return pa.table(columns)


def proofs(leaves: DataFrame) -> DataFrame:
    """Prove every row of ``doc_id, source, leaf, received`` (``PROOFS``, after ``doc_id``).

    ``leaf`` is a row's digest in the manifest and ``received`` that of the row as it arrived;
    ``folded_root`` follows from the latter and the proof, and equals ``root`` only if nothing changed. ``proof``
    is the siblings' digests end to end; ``place, size, tree, trees`` say where among its siblings each node on the way stands.
    Leaves of a source are ordered by id (null first), then digest; sources by name (null first). Repeated rows are leaves
    of their own. No rows give no rows.
    """
    numbered = numbered_leaves(leaves.select("doc_id", "source", "leaf", "received"))
    lowest = numbered.select("tree", F.lit(0).alias("level"), "place", "size", F.col("leaf").alias("digest"))
    nodes = lowest.unionByName(nodes_above(lowest))
    count = numbered.select("tree", "trees").distinct()
    subroots = nodes.where("size = 1").join(broadcast_checked(count), "tree").select(
        F.lit(TOP).cast("long").alias("tree"), F.lit(0).alias("level"), F.col("tree").alias("place"), F.col("trees").alias("size"), "digest"
    )
    subroots = checkpointed(subroots)
    nodes = nodes.unionByName(subroots).unionByName(nodes_above(subroots))
    wanted = numbered.select("unit", "tree", "trees", "place", "size").groupBy("unit").applyInArrow(
        needed, "unit long, tree long, level int, place long"
    )
    fetched = wanted.join(nodes.drop("size"), ["tree", "level", "place"])
    kind = dict(leaves.dtypes)["doc_id"]
    return numbered.groupBy("unit").cogroup(fetched.groupBy("unit")).applyInArrow(proved, f"doc_id {kind}, {PROOFS}")


def audited_documents(docs: DataFrame) -> DataFrame:
    """Manifest digests of all documents, and whether the text received (``received_text``) is the one they stand for."""
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select(
        "doc_id", "source", row_digest(*fields, F.col("text")).alias("leaf"), row_digest(*fields, F.col("received_text")).alias("received")
    )
    return proofs(leaves).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2("proof", 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
