"""Event-time window counts over topic records.

Windows are epoch-aligned, tumbling and half-open: ``[start, start + size)``
with ``start = floor(ms / size) * size`` over the record timestamp. Counts use
``groupBy`` so Spark combines partial counts on the map side before one
shuffle by window; a window holding a large share of the records therefore
costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.functions import epoch_ms, floor_div, utf8_text, window_start_ms
from streamlens.operators.scan import position_in_group, running_aggregate

TEN_SECONDS_MS = 10_000
ONE_HOUR_MS = 3_600_000


def with_window_start(df: DataFrame, size_ms: int = TEN_SECONDS_MS, ms: Column | None = None, out: str = "window_start_ms") -> DataFrame:
    """Add the window start (epoch ms) of each record's timestamp."""
    ms = epoch_ms("timestamp") if ms is None else ms
    return df.withColumn(out, window_start_ms(ms, size_ms))


def window_counts(
    df: DataFrame,
    size_ms: int = TEN_SECONDS_MS,
    keys: Sequence[Column | str] = (),
    ms: Column | None = None,
) -> DataFrame:
    """Records per window (and per ``keys``): ``window_start_ms``, keys, ``records``.

    With no keys the count is global, as when every record is re-keyed to one
    constant. Empty windows give no row.
    """
    w = with_window_start(df, size_ms, ms)
    return w.groupBy("window_start_ms", *keys).agg(F.count(F.lit(1)).alias("records"))


def as_text_records(counts: DataFrame) -> DataFrame:
    """Publishable form of global counts: key = window start, value = count, as text."""
    return counts.select(
        F.col("window_start_ms").cast("string").alias("key"),
        F.col("records").cast("string").alias("value"),
    )


def window_counts_per_key(df: DataFrame, size_ms: int = TEN_SECONDS_MS) -> DataFrame:
    """Counts per window and record key read as UTF-8 text (null keys form one group)."""
    keyed = df.withColumn("key_text", utf8_text("key"))
    return window_counts(keyed, size_ms, ["key_text"]).select("window_start_ms", "key_text", "records")


def window_counts_timestamps(df: DataFrame, size_ms: int = ONE_HOUR_MS) -> DataFrame:
    """Global counts with window bounds as TIMESTAMPs: window_start, window_end, records."""
    counts = window_counts(df, size_ms)
    return counts.select(
        F.timestamp_millis("window_start_ms").alias("window_start"),
        F.timestamp_millis(F.col("window_start_ms") + F.lit(size_ms)).alias("window_end"),
        "records",
    )


def distinct_record_counts(df: DataFrame, size_ms: int = TEN_SECONDS_MS) -> DataFrame:
    """Window counts where records equal in key, value and timestamp count once.

    The de-duplication is an aggregate, so copies are merged on the map side
    before any shuffle, however many copies one record has.
    """
    distinct = df.groupBy("key", "value", "timestamp").agg(F.lit(1).alias("_one")).select("timestamp")
    return window_counts(distinct, size_ms)


def count_changelog(
    df: DataFrame,
    size_ms: int = TEN_SECONDS_MS,
    order_cols: Sequence[str | Column] = ("timestamp", "partition", "offset"),
    ms: Column | None = None,
    keep: Sequence[str] = ("partition", "offset"),
) -> DataFrame:
    """Per-record changelog of the global window count.

    Each record emits its window start and its 1-based position among the
    window's records in ``order_cols`` (the running count after it arrived),
    both as text. Positions come from a skew-safe running sum, so a window
    with many records is split over many tasks.
    """
    w = with_window_start(df, size_ms, ms)
    if all(isinstance(c, str) for c in order_cols):
        # The scan writes its rows, so payloads must not come along.
        w = w.select(*dict.fromkeys([*keep, *order_cols, "window_start_ms"]))
    ranked = position_in_group(w, ["window_start_ms"], list(order_cols), "_position")
    return ranked.select(
        *keep,
        F.col("window_start_ms").cast("string").alias("key"),
        F.col("_position").cast("string").alias("value"),
    )


def with_max_before(df: DataFrame, out: str = "max_before_ms") -> DataFrame:
    """Add the largest timestamp (epoch ms) among earlier records of the same partition.

    Arrival order is offset order within a topic partition. The first record
    of a partition gets null.
    """
    with_ms = df.withColumn("_ms", epoch_ms("timestamp"))
    return running_aggregate(with_ms, ["partition"], ["offset"], "_ms", out, "max", inclusive=False)


def with_lateness(records: DataFrame, arrivals: DataFrame, size_ms: int = TEN_SECONDS_MS) -> DataFrame:
    """``window_start_ms`` of each record, and how far stream time was past the window's end when it came (``late_ms``).

    Records are taken in arrival order over all partitions: by ``arrivals``
    (``partition, offset, arrived_at``), else by their own timestamp, ties by position.
    Stream time is the largest record timestamp so far. ``late_ms`` is negative while the
    window is open, so a record is lost under a grace period when it is at least that long.
    """
    # Repeated arrival rows must not repeat records.
    arrived = arrivals.groupBy("partition", "offset").agg(F.min("arrived_at").alias("arrived_at"))
    ms = epoch_ms("timestamp")
    taken = records.join(arrived, ["partition", "offset"], "left").select(
        F.coalesce("arrived_at", "timestamp").alias("arrived_at"), "partition", "offset", ms.alias("ms")
    )
    seen = running_aggregate(taken, [], ["arrived_at", "partition", "offset"], "ms", "stream_ms", "max")
    start = window_start_ms(F.col("ms"), size_ms)
    return seen.select(start.alias("window_start_ms"), (F.col("stream_ms") - start - F.lit(size_ms)).alias("late_ms"))


def final_window_counts(
    records: DataFrame, arrivals: DataFrame, size_ms: int = TEN_SECONDS_MS, grace_ms: int = TEN_SECONDS_MS
) -> DataFrame:
    """Window counts emitted once per window after a grace period: ``window_start_ms, records``.

    Records that arrive once their window has closed are dropped, and windows that are still
    open after the last record give no row (see :func:`with_lateness`).
    """
    seen = with_lateness(records, arrivals, size_ms)
    counts = seen.groupBy("window_start_ms").agg(F.count(F.when(F.col("late_ms") < grace_ms, 1)).alias("records"))
    last = records.agg(F.max(epoch_ms("timestamp"))).first()[0] or 0
    return counts.where((F.col("records") > 0) & (F.col("window_start_ms") + F.lit(size_ms + grace_ms) <= F.lit(last)))


def grace_losses(records: DataFrame, arrivals: DataFrame, grace_seconds: Sequence[int], size_ms: int = TEN_SECONDS_MS) -> DataFrame:
    """What final-only counts lose under each grace period: ``grace_seconds, dropped, windows_short``.

    All periods are judged in one pass, as each record's lateness is compared with every one.
    """
    late = with_lateness(records, arrivals, size_ms)
    per_window = late.groupBy("window_start_ms").agg(
        *[F.count(F.when(F.col("late_ms") >= g * 1000, 1)).alias(f"lost{g}") for g in grace_seconds]
    )
    totals = per_window.agg(
        *[F.coalesce(F.sum(f"lost{g}"), F.lit(0)).alias(f"dropped{g}") for g in grace_seconds],
        *[F.count(F.when(F.col(f"lost{g}") > 0, 1)).alias(f"short{g}") for g in grace_seconds],
    )
    rows = [
        F.struct(F.lit(g).alias("grace_seconds"), F.col(f"dropped{g}").alias("dropped"), F.col(f"short{g}").alias("windows_short"))
        for g in grace_seconds
    ]
    return totals.select(F.inline(F.array(*rows)))


def outages(df: DataFrame, every_ms: int = 1_000) -> DataFrame:
    """Longest stretches of time without a keyed record, where one is due every ``every_ms``: ``start_ms, end_ms, missing``.

    Periods are epoch-aligned. Those before the first keyed record and after the last one don't
    count. ``end_ms`` is where the next period with a record begins.
    """
    periods = df.where(F.col("key").isNotNull()).select(floor_div(epoch_ms("timestamp"), every_ms).alias("period")).distinct()
    seen = running_aggregate(periods, [], ["period"], "period", "before", "max", inclusive=False)
    return seen.where("period > before + 1").select(
        ((F.col("before") + 1) * every_ms).alias("start_ms"),
        (F.col("period") * every_ms).alias("end_ms"),
        (F.col("period") - F.col("before") - 1).alias("missing"),
    )
