"""Checks over topic records: copies, late arrivals and tick labels."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.functions import epoch_ms, floor_div, second_of_minute, utf8_text, window_start_ms
from streamlens.operators.windows import TEN_SECONDS_MS, with_max_before

# More than any offset, so that partition * OFFSETS + offset orders records by position.
OFFSETS = Decimal(10**19)


def retry_duplicates(df: DataFrame) -> DataFrame:
    """Groups of records sent more than once: equal key, value and timestamp per topic.

    One row per group of two or more copies: topic, partition and offset of
    the first copy (smallest partition, then offset) and ``copies``. Copies
    are counted with a combinable aggregate, so a huge copy group is merged
    on the map side. Partition and offset are packed into one number, which
    Spark aggregates by hashing; a struct would have it sort every payload.
    """
    packed = F.col("partition").cast("decimal(10,0)") * F.lit(OFFSETS) + F.col("offset").cast("decimal(19,0)")
    groups = df.groupBy("topic", "key", "value", "timestamp").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(packed).alias("_first"),
    )
    return groups.where(F.col("copies") >= 2).select(
        "topic",
        F.floor(F.col("_first") / F.lit(OFFSETS)).cast("int").alias("partition"),
        (F.col("_first") % F.lit(OFFSETS)).cast("long").alias("offset"),
        "copies",
    )


def label_ticks(df: DataFrame, ms: Column, label: Column | str = "on time", keep: tuple[str, ...] = ()) -> DataFrame:
    """Tick records from event times: key = second of the minute, value = window,second,label.

    The record time is the event time truncated to the millisecond.
    """
    label = F.lit(label) if isinstance(label, str) else label
    second = second_of_minute(ms)
    value = F.when(
        ms.isNotNull(),
        F.concat_ws(",", window_start_ms(ms, TEN_SECONDS_MS).cast("string"), second.cast("string"), label),
    )
    return df.select(
        *keep,
        second.cast("string").alias("key"),
        value.alias("value"),
        F.timestamp_millis(ms).alias("timestamp"),
    )


def late_records(df: DataFrame, size_ms: int = TEN_SECONDS_MS) -> DataFrame:
    """Records that arrived after a later-stamped record of the same partition.

    late_ms is how far the record's timestamp lies behind the largest earlier
    timestamp (max_before); revises_window tells whether that earlier record
    was already in a later window, so the record revises a window count.
    """
    seen = with_max_before(df.select("partition", "offset", "timestamp"))
    late = seen.where(F.col("_ms") < F.col("max_before_ms"))
    return late.select(
        "partition",
        "offset",
        "timestamp",
        F.timestamp_millis("max_before_ms").alias("max_before"),
        (F.col("max_before_ms") - F.col("_ms")).alias("late_ms"),
        (window_start_ms(F.col("max_before_ms"), size_ms) > window_start_ms(F.col("_ms"), size_ms)).alias(
            "revises_window"
        ),
    )


def audit_tick_labels(df: DataFrame) -> DataFrame:
    """Check each tick's payload ``window,second,info`` against its key and time."""
    text = utf8_text("value")
    parts = F.split(text, ",", -1)
    well_formed = (
        text.isNotNull()
        & (F.size(parts) == 3)
        & F.element_at(parts, 1).rlike(r"^-?[0-9]+$")
        & F.element_at(parts, 2).rlike(r"^-?[0-9]+$")
    )
    window_ms = F.when(well_formed, F.element_at(parts, 1).try_cast("long"))
    second = F.when(well_formed, F.element_at(parts, 2).try_cast("int"))
    info = F.when(well_formed, F.element_at(parts, 3))
    ms = epoch_ms("timestamp")
    key_text = utf8_text("key")
    key_int = F.when(key_text.rlike(r"^-?[0-9]+$"), key_text.try_cast("int"))
    ok = (
        well_formed
        & (window_ms == window_start_ms(ms, TEN_SECONDS_MS))
        & (second == F.pmod(floor_div(ms, 1000), F.lit(60)))
        & (second == key_int)
        & info.isin("on time", "late")
    )
    return df.select(
        "partition",
        "offset",
        window_ms.alias("window_ms"),
        second.alias("second"),
        info.alias("info"),
        F.coalesce(ok, F.lit(False)).alias("label_ok"),
    )
