"""Connected components of links that may form very large groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.llm.common import checkpointed

# Links that a task unites at once; bounds its memory.
LINKS = 2**18


def smallest_linked(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All nodes of the links, and for each the smallest node that these links reach."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends.reshape(2, -1)
    root = np.arange(len(nodes))
    while (apart := root[x] != root[y]).any():
        x, y = root[x[apart]], root[y[apart]]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (further := root[root]).tobytes() != root.tobytes():
            root = further
    return nodes, nodes[root]


def united(links: DataFrame) -> DataFrame:
    """Links ``a, b`` from each node to the smallest one that up to ``LINKS`` links of its partition reach."""

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in in_lots(batches):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in smallest_linked(*some)], names=["a", "b"])

    def in_lots(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        held, size = [], 0
        for batch in batches:
            for lo in range(0, len(batch), LINKS):
                rows = batch.slice(lo, LINKS)
                if size + len(rows) > LINKS:
                    yield np.concatenate(held, axis=1)
                    held, size = [], 0
                held.append(np.stack([rows["a"].to_numpy(), rows["b"].to_numpy()]))
                size += len(rows)
        if size:
            yield np.concatenate(held, axis=1)

    return links.mapInArrow(unite, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in the links ``a, b``; a component is named by its smallest node.

    Tasks first unite bounded lots of links. If one lot holds all, that is the result. Otherwise two
    steps alternate until every node points at its component's smallest one: each node
    hands its larger neighbours, then its smaller ones, to the smallest it knows. Links never
    grow in number, and a node's links are joined with one row, never gathered.
    """
    links = checkpointed(links.select("a", "b").where("a != b"))
    lots = -(-links.count() // LINKS)
    links = checkpointed(united(links.coalesce(max(1, lots))))
    if lots <= 1:
        return links.toDF("node", "component")
    links = checkpointed(links.where("a != b").distinct())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a")
        small = small.select(F.col("b").alias("a"), F.col("root").alias("b")).where("a != b").unionByName(least.withColumnRenamed("root", "b"))
        links = checkpointed(small.distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
        state = now
