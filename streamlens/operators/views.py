"""Keyed views of topics: the last record per key wins, a null value deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.functions import utf8_text


def key_states(records: DataFrame) -> DataFrame:
    """Per key text: last record (by partition, offset) and the record count.

    Records with a null key are ignored. Both aggregates combine on the map
    side, so a key with a large share of the records is reduced early.
    """
    keyed = records.where(F.col("key").isNotNull()).select(
        utf8_text("key").alias("key"),
        F.struct("partition", "offset", utf8_text("value").alias("value"), "timestamp").alias("_last"),
    )
    agg = keyed.groupBy("key").agg(F.max("_last").alias("_last"), F.count(F.lit(1)).alias("records"))
    return agg.select(
        "key",
        F.col("_last.partition").alias("partition"),
        F.col("_last.offset").alias("offset"),
        F.col("_last.value").alias("value"),
        F.col("_last.timestamp").alias("timestamp"),
        "records",
    )


def merge_key_states(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Merge new key states into stored ones: later positions win, counts add up."""
    if current is None:
        return updates
    both = current.unionByName(updates)
    agg = both.groupBy("key").agg(
        F.max(F.struct("partition", "offset", "value", "timestamp")).alias("_last"),
        F.sum("records").alias("records"),
    )
    return agg.select(
        "key",
        F.col("_last.partition").alias("partition"),
        F.col("_last.offset").alias("offset"),
        F.col("_last.value").alias("value"),
        F.col("_last.timestamp").alias("timestamp"),
        "records",
    )


def visible_view(states: DataFrame) -> DataFrame:
    """Keys whose last record is not a tombstone: key, value, timestamp, records."""
    return states.where(F.col("value").isNotNull()).select("key", "value", "timestamp", "records")
