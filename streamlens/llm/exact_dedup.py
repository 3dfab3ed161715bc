"""Exact duplicates: digests merged up a tree of runs, the outcome handed back down it.

Each document's SHA-256 digest starts in one of ``runs`` runs. Every round merges
``fan_in`` neighbouring runs, keeping per digest one entry with the kept id and the number
of copies, until one run is left. The outcome returns through the same levels, so the rows
of a digest that a large part of the corpus shares are never in one task: at the lowest
level they are spread over all runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm.common import checkpointed
from streamlens.sources.tables import read_table

COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def exact_copies(docs: DataFrame, keep: str = "max", runs: int = 64, fan_in: int = 8) -> DataFrame:
    """Group documents whose texts are byte for byte equal.

    Returns one row per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.
    ``keep`` names the row that stays: the largest ("max") or smallest
    ("min") id. A null text counts as empty, so null and empty texts are copies of each
    other. A null id is a row like any other but is kept only if its whole group has null
    ids. Repeated rows count as copies; an empty table gives an empty result; other columns
    are ignored. Groups match on digest and byte length.
    """
    pick = {"max": F.max, "min": F.min}[keep]
    text = F.coalesce("text", F.lit(""))
    level = checkpointed(
        docs.select(
            "doc_id",
            F.unhex(F.sha2(text, 256)).alias("digest"),
            F.octet_length(text).alias("n_bytes"),
            F.pmod(F.xxhash64("doc_id"), F.lit(runs)).alias("run"),
        )
    )
    rows, levels = level, []
    rows = level
    level = level.withColumns({"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")})
    levels = []
    while True:
        level = level.groupBy("digest", "n_bytes", "run").agg(
            pick("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
        )
        levels.append(level)
        if runs == 1:
            break
        runs = -(-runs // fan_in)
        level = level.withColumn("run", F.floor(F.col("run") / fan_in))
    outcome = levels.pop()
    for below in reversed(levels):
        parent = outcome.withColumnRenamed("run", "parent")
        own = below.select("digest", "n_bytes", "run", F.floor(F.col("run") / fan_in).alias("parent"))
        outcome = own.join(parent, ["digest", "n_bytes", "parent"]).drop("parent")
    return rows.join(outcome, ["digest", "n_bytes", "run"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def document_copies(spark: SparkSession, base: str) -> DataFrame:
    """Which documents are exact copies of another, and which one of each group stays."""
    return exact_copies(read_table(spark, base, "documents").select("doc_id", "text"))
