"""Running aggregates over ordered groups that stay balanced under key skew.

A window function partitioned by a group key sends each group to one task, so
a group holding a third of all rows would be handled by a single core. The
scan here first range-partitions the rows on (group, order) into slices; range
bounds come from sampling the sort key, so a hot group is cut across many
slices. An ordinary window then aggregates each group within its slice, and
what a group had in earlier slices is its carry. Only the first and the last
group of a slice can cross its border, so carries are computed for those alone
and broadcast: there is at most one per slice.

The slices are checkpointed, as a second evaluation of a range partitioning may
sample different bounds. Spark removes checkpoints that are no longer used if
``spark.cleaner.referenceTracking.cleanCheckpoints`` is set. Supported
aggregates are associative: ``max``, ``min`` and ``sum``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.sources.tables import fresh_dir, shared_dir

_AGGS = {"max": F.max, "min": F.min, "sum": F.sum}
_COMBINE = {"max": F.greatest, "min": F.least}

_SLICE = "_scan_slice"


def default_slices(df: DataFrame) -> int:
    """Slice count for a scan: the session's shuffle partition count."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def stable_slices(df: DataFrame, sort_key: Sequence[Column], slices: int) -> DataFrame:
    """``df`` range-partitioned on ``sort_key``, with each row's slice (``_scan_slice``) fixed by a checkpoint."""
    shared_dir(df.sparkSession)
    return df.repartitionByRange(slices, *sort_key).withColumn(_SLICE, F.spark_partition_id()).checkpoint(eager=True)


def _same_group(groups: Sequence[str], names: dict[str, str]) -> Column:
    return reduce(Column.__and__, [F.col(g).eqNullSafe(F.col(names[g])) for g in groups], F.lit(True))


def running_aggregate(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    value: str,
    out: str,
    agg: str = "max",
    inclusive: bool = True,
    slices: int | None = None,
) -> DataFrame:
    """Add ``out``: ``agg`` of ``value`` over the rows of the same group up to this row.

    Rows are ordered by ``order_cols`` within each group of ``group_cols``; without
    groups all rows form one. ``inclusive=False`` leaves the current row out (earlier
    rows only). Order columns should make the order total; ties fall into either order.
    The result equals a window function
    ``agg(value) OVER (PARTITION BY group ORDER BY order ROWS UNBOUNDED PRECEDING)``.
    """
    if agg not in _AGGS:
        raise ValueError(f"unsupported aggregate {agg!r}")
    fn, groups = _AGGS[agg], list(group_cols)
    order = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    table = stable_slices(df, [*[F.col(g) for g in groups], *order], slices or default_slices(df))
    frame_end = Window.currentRow if inclusive else -1
    own_slice = Window.partitionBy(_SLICE, *groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, frame_end)
    local = table.withColumn("_scan_local", fn(value).over(own_slice))

    names = {g: f"_scan_group{i}" for i, g in enumerate(groups)}
    at_border = table
    if groups:
        group = F.struct(*[F.col(g).alias(names[g]) for g in groups])
        ends = table.groupBy(_SLICE).agg(F.min(group).alias("first"), F.max(group).alias("last"))
        crossing = ends.select(F.explode(F.array("first", "last")).alias("g")).select("g.*").distinct()
        at_border = table.join(F.broadcast(crossing), _same_group(groups, names), "left_semi")
    segments = at_border.groupBy(_SLICE, *groups).agg(fn(value).alias("_scan_segment"))
    earlier = Window.partitionBy(*groups).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carries = segments.withColumn("_scan_carry", fn("_scan_segment").over(earlier)).where("_scan_carry IS NOT NULL")
    carries = carries.select(F.col(_SLICE).alias("_scan_at"), *[F.col(g).alias(n) for g, n in names.items()], "_scan_carry")

    joined = local.join(F.broadcast(carries), (F.col(_SLICE) == F.col("_scan_at")) & _same_group(groups, names), "left")
    if agg == "sum":
        total = F.coalesce(F.col("_scan_carry"), F.lit(0)) + F.coalesce(F.col("_scan_local"), F.lit(0))
        combined = F.when(F.col("_scan_carry").isNotNull() | F.col("_scan_local").isNotNull(), total)
    else:
        combined = _COMBINE[agg](F.col("_scan_carry"), F.col("_scan_local"))
    return joined.withColumn(out, combined).drop(_SLICE, "_scan_local", "_scan_carry", "_scan_at", *names.values())


def position_in_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    out: str,
    slices: int | None = None,
) -> DataFrame:
    """Add ``out``: 1-based position of each row within its group in the given order.

    Equal to ``row_number()`` over the same window, but a hot group is spread
    over many tasks.
    """
    ones = df.withColumn("_scan_one", F.lit(1).cast("long"))
    res = running_aggregate(ones, group_cols, order_cols, "_scan_one", out, "sum", True, slices)
    return res.drop("_scan_one")


def ordered_parts(rows: DataFrame, group: str, order: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``rows`` written in order to the shared folder, and where each task's part of a group begins.

    For numbering wide rows of few groups: they are shuffled once and need no window. Rows get
    an ascending number ``at`` and their ``part``. The second table holds ``group, part, first``
    (its least ``at``), ``before`` (rows of the group in earlier parts) and ``size`` (in all),
    so a row's place in its group is ``before + at - first``. It has at most one row for each
    group and task.
    """
    spark, path = rows.sparkSession, fresh_dir(rows.sparkSession, "ordered")
    columns = [group, *order, "_row"]
    numbered = rows.withColumn("_row", F.monotonically_increasing_id())
    sliced = numbered.repartitionByRange(*columns).sortWithinPartitions(*columns).drop("_row")
    sliced.withColumn("at", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path).withColumn("part", F.shiftright("at", 33))
    parts = stored.groupBy(group, "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    same = Window.partitionBy(group)
    earlier = same.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n").over(earlier), F.lit(0))
    starts = parts.select(group, "part", "first", before.alias("before"), F.sum("n").over(same).alias("size"))
    return stored, starts.checkpoint(eager=True)
