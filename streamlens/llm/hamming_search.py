"""Exact nearest neighbours of binary codes by multi-index hashing.

A code is cut into segments and indexed under each. A search probes all segment values within
a growing radius of the query's. After radius ``r`` every code at a distance below
``segments * (r + 1)`` has been seen, so a query ends once its k-th distance lies below that.
"""

from __future__ import annotations

from itertools import combinations
from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.llm.common import checkpointed
from streamlens.sources.tables import read_table

BITS = 64


def sign_code(vector: Column) -> Column:
    """A vector's signs as a 64-bit code, one bit for each of at most 64 dimensions; null if there are more."""
    bits = F.transform(vector, lambda x, i: F.when(x > 0, F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(0))
    code = F.aggregate(bits, F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b))
    return F.when(F.size(vector) <= BITS, code)


def nearest(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows of ``codes`` nearest to each row of ``queries`` by Hamming distance.

    Both have columns ``id`` and ``code`` (long). Returns ``query_id, rank, id, distance``;
    equal distances rank by id. A row is no neighbour of itself (same id). Null ids and null
    codes take no part; repeated rows count once; with fewer than ``k`` other rows all are
    returned. Only the ``k + 1`` smallest ids of a code are indexed, which is all that a top-k
    can show of it, so a code that many rows share costs no more than others.
    """
    first = Window.partitionBy("code").orderBy("id")
    kept = codes.select("id", "code").dropna().distinct().withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1)
    index = checkpointed(kept.groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    segments = max(1, min(16, round(BITS / max(4.0, log2(max(2, index.count()))))))
    width = ceil(BITS / segments)
    segments = ceil(BITS / width)

    def part(code: Column | str, j: Column) -> Column:
        moved = F.call_function("shiftrightunsigned", F.col(code) if isinstance(code, str) else code, (j * width).cast("int"))
        return moved.bitwiseAND(F.lit(2**width - 1 if width < BITS else -1))

    every = F.explode(F.sequence(F.lit(0), F.lit(segments - 1)))
    postings = index.withColumn("segment", every).withColumn("value", part("code", F.col("segment")))
    queries = queries.select("id", "code").dropna().distinct()
    pending = checkpointed(queries.select(F.col("code").alias("query")).distinct())
    best, finished = None, []
    for radius in range(width + 1):
        flips = [sum(1 << b for b in bits) for bits in combinations(range(width), radius)]
        flips = [f - 2**64 if f >= 2**63 else f for f in flips]
        probes = pending.withColumn("segment", every).withColumn("flip", F.explode(F.lit(flips)))
        probes = probes.withColumn("value", part("query", F.col("segment")).bitwiseXOR(F.col("flip")))
        apart = F.col("query").bitwiseXOR(F.col("code"))
        # A code is met once: at its smallest segment distance, in the first segment that has it.
        gaps = [F.bit_count(part(apart, F.lit(j))) for j in range(segments)]
        new = F.lit(True)
        for j, gap in enumerate(gaps):
            new = new & ((gap > radius) | (F.lit(j) >= F.col("segment")) & (gap == radius))
        met = (
            probes.join(postings, ["segment", "value"])
            .where(new)
            .select("query", F.bit_count(apart).alias("distance"), "ids")
        )
        best = met if best is None else best.join(pending, "query", "left_semi").unionByName(met)
        nearer = Window.partitionBy("query").orderBy("distance", F.col("ids")[0])
        ranked = best.withColumn("n", F.row_number().over(nearer)).where(F.col("n") <= k + 1).drop("n")
        best = checkpointed(ranked)
        covered = segments * (radius + 1)
        done = (
            best.where(F.col("distance") < covered).groupBy("query").agg(F.sum(F.size("ids")).alias("n")).where(F.col("n") > k)
        )
        finished.append(best.join(done, "query", "left_semi"))
        pending = checkpointed(pending.join(done, "query", "left_anti"))
        if pending.isEmpty():
            break
    else:
        finished.append(best.join(pending, "query", "left_semi"))
    found = finished[0]
    for more in finished[1:]:
        found = found.unionByName(more)
    order = Window.partitionBy("query_id").orderBy("distance", "id")
    return (
        queries.withColumnsRenamed({"id": "query_id", "code": "query"})
        .join(found, "query")
        .select("query_id", "distance", F.explode("ids").alias("id"))
        .where("id != query_id")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "id", "distance")
    )


def vector_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest vectors, by sign codes, of every vector whose id is divisible by 100."""
    vectors = read_table(spark, base, "embeddings")
    codes = checkpointed(vectors.select(F.col("vec_id").alias("id"), sign_code(F.col("embedding")).alias("code")))
    return nearest(codes, codes.where("id % 100 = 0"))
