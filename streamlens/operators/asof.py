"""As-of lookup: for each output row, the latest input of the same key at or before it.

Inputs are first reduced to one candidate per (key, time), the greatest by
the payload order, which merges repeated inputs on the map side. Outputs and
candidates are then merged into one time-ordered sequence per key and a
running maximum of the candidate carries the latest input forward to every
output. The running maximum is the skew-safe scan of
:mod:`streamlens.operators.scan`, so a key holding a large share of all rows
is split across many tasks instead of being sorted by one.

Ties: an input at the same time as an output counts as earlier (``in <= out``).
Outputs with a null key never match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.operators.scan import running_aggregate

_K, _T, _SIDE, _CAND = "_asof_key", "_asof_time", "_asof_side", "_asof_candidate"


def latest_at_or_before(
    outputs: DataFrame,
    inputs: DataFrame,
    out_key: Column,
    out_time: Column,
    in_key: Column,
    in_time: Column,
    payload: Sequence[tuple[str, Column]] = (),
    match: str = "match",
    slices: int | None = None,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Add struct column ``match`` to ``outputs``: the latest input with the same key.

    ``match`` has field ``ms`` (the input time) followed by the ``payload``
    fields; among inputs with the same time, the greatest payload wins. It is
    null when no input of that key has a time at or before the output's.
    One row is returned per output row.

    ``tiebreak`` names output columns that tell output rows apart (such as
    their record position). They extend the sort key, so that many copies of
    one output record, which share key and time, can still be split across
    tasks by the range partitioning of the scan.
    """
    candidate = F.struct(in_time.alias("ms"), *[c.alias(n) for n, c in payload])
    candidates = (
        inputs.select(in_key.alias(_K), in_time.alias(_T), candidate.alias(_CAND))
        .where(F.col(_K).isNotNull() & F.col(_T).isNotNull())
        .groupBy(_K, _T)
        .agg(F.max(_CAND).alias(_CAND))
        .withColumn(_SIDE, F.lit(0))
    )
    tagged = outputs.withColumn(_K, out_key).withColumn(_T, out_time).withColumn(_SIDE, F.lit(1))
    keyed = tagged.where(F.col(_K).isNotNull() & F.col(_T).isNotNull())
    unkeyed = tagged.where(F.col(_K).isNull() | F.col(_T).isNull())
    merged = keyed.unionByName(candidates, allowMissingColumns=True)
    order = [_T, _SIDE, *tiebreak]
    scanned = running_aggregate(merged, [_K], order, _CAND, match, "max", inclusive=True, slices=slices)
    matched = scanned.where(F.col(_SIDE) == 1).drop(_CAND)
    misses = unkeyed.withColumn(match, F.lit(None).cast(candidates.schema[_CAND].dataType))
    return matched.unionByName(misses).drop(_K, _T, _SIDE)
