"""Versions of what is known about a key over time, from its records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.operators.scan import running_aggregate


def key_history(records: DataFrame, fields: Sequence[str], tiebreak: Sequence[str]) -> DataFrame:
    """Periods ``key, valid_from, valid_to, *fields`` in which a key's ``fields`` stayed the same.

    Of a key's records with the same ``timestamp`` only the greatest by ``tiebreak`` counts.
    Nulls equal each other. ``valid_to`` is the start of the key's next period, null for its
    last one. A key with very many records is spread over many tasks.
    """
    values = F.struct(*fields)
    last = records.groupBy("key", "timestamp").agg(F.max(F.struct(*tiebreak, values.alias("now"))).alias("last"))
    # Times ascend within a key, so the greatest earlier pair is the one just before.
    states = last.select("key", "timestamp", F.struct("timestamp", F.col("last.now").alias("now")).alias("state"))
    seen = running_aggregate(states, ["key"], ["timestamp"], "state", "before", "max", inclusive=False)
    changes = seen.where(F.col("before").isNull() | ~F.col("before.now").eqNullSafe(F.col("state.now")))
    starts = changes.select("key", F.col("timestamp").alias("valid_from"), "state.now.*")
    ended = running_aggregate(starts, ["key"], [F.col("valid_from").desc()], "valid_from", "valid_to", "min", inclusive=False)
    return ended.select("key", "valid_from", "valid_to", *fields)
