"""Window-count jobs over the events topic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from streamlens.operators import windows as W
from streamlens.operators.records import audit_tick_labels, late_records
from streamlens.schemas import EVENT_ARRIVALS
from streamlens.sources.tables import read_table, table_path
from streamlens.sources.topics import append_topic, read_topic, to_records

# DuckDB statement of the global 10-second window count, over the table event_topic.
WINDOW_COUNTS_SQL = """
SELECT CAST((epoch_ms("timestamp") // 10000) * 10000 AS VARCHAR) AS key,
       CAST(count(*) AS VARCHAR) AS value
FROM event_topic
GROUP BY 1
"""

# DuckDB statement of the per-record changelog: position in the window by (timestamp, partition, offset).
WINDOW_CHANGELOG_SQL = """
SELECT "partition", "offset",
       CAST((epoch_ms("timestamp") // 10000) * 10000 AS VARCHAR) AS key,
       CAST(row_number() OVER (PARTITION BY epoch_ms("timestamp") // 10000
                               ORDER BY "timestamp", "partition", "offset") AS VARCHAR) AS value
FROM event_topic
"""

# DuckDB statement of counts per 10-second window and key text.
WINDOW_COUNTS_PER_KEY_SQL = """
SELECT (epoch_ms("timestamp") // 10000) * 10000 AS window_start_ms,
       decode(key) AS key_text,
       count(*) AS records
FROM event_topic
GROUP BY 1, 2
"""

# DuckDB statement of the hourly global count.
WINDOW_COUNTS_HOURLY_SQL = """
SELECT make_timestamptz(((epoch_ms("timestamp") // 3600000) * 3600000) * 1000) AS window_start,
       make_timestamptz(((epoch_ms("timestamp") // 3600000) * 3600000 + 3600000) * 1000) AS window_end,
       count(*) AS records
FROM event_topic
GROUP BY 1, 2
"""

# DuckDB statement of window counts over distinct (key, value, timestamp) records.
WINDOW_COUNTS_DISTINCT_RECORDS_SQL = """
SELECT (epoch_ms("timestamp") // 10000) * 10000 AS window_start_ms, count(*) AS records
FROM (SELECT DISTINCT key, value, "timestamp" FROM event_topic)
GROUP BY 1
"""

# DuckDB statement of what final-only counts lose under several grace periods, by arrival order over all partitions.
GRACE_PERIOD_LOSSES_SQL = """
WITH a AS (SELECT "partition", "offset", min(arrived_at) AS arrived_at FROM event_arrivals GROUP BY ALL),
taken AS (
  SELECT epoch_ms("timestamp") AS ms, epoch_ms("timestamp") // 10000 * 10000 AS w,
         max(epoch_ms("timestamp")) OVER (ORDER BY coalesce(arrived_at, "timestamp"), "partition", "offset"
                                         ROWS UNBOUNDED PRECEDING) AS stream_ms
  FROM event_topic LEFT JOIN a USING ("partition", "offset")
)
SELECT g AS grace_seconds,
       count(*) FILTER (stream_ms >= w + 10000 + g * 1000) AS dropped,
       count(DISTINCT w) FILTER (stream_ms >= w + 10000 + g * 1000) AS windows_short
FROM taken, (SELECT unnest([0, 10, 60, 600, 3600, 86400]) AS g) GROUP BY g
"""

# DuckDB statement of counts that are published once, after 10 seconds of grace.
WINDOW_COUNTS_FINAL_ONLY_SQL = """
WITH a AS (SELECT "partition", "offset", min(arrived_at) AS arrived_at FROM event_arrivals GROUP BY ALL),
taken AS (
  SELECT epoch_ms("timestamp") // 10000 * 10000 AS w,
         max(epoch_ms("timestamp")) OVER (ORDER BY coalesce(arrived_at, "timestamp"), "partition", "offset"
                                         ROWS UNBOUNDED PRECEDING) AS stream_ms
  FROM event_topic LEFT JOIN a USING ("partition", "offset")
)
SELECT CAST(w AS VARCHAR) AS key, CAST(count(*) AS VARCHAR) AS value
FROM taken
WHERE stream_ms < w + 20000 AND w + 20000 <= (SELECT max(epoch_ms("timestamp")) FROM event_topic)
GROUP BY w
"""

# DuckDB statement of records stamped earlier than an earlier-arrived record of their partition.
LATE_TICKS_SQL = """
WITH seen AS (
  SELECT "partition", "offset", "timestamp", epoch_ms("timestamp") AS ms,
         max(epoch_ms("timestamp")) OVER (PARTITION BY "partition" ORDER BY "offset"
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb
  FROM event_topic
)
SELECT "partition", "offset", "timestamp", make_timestamptz(mb * 1000) AS max_before,
       mb - ms AS late_ms, (mb // 10000) > (ms // 10000) AS revises_window
FROM seen WHERE ms < mb
"""

# DuckDB statement of the stretches of seconds that lack a keyed record.
TICK_OUTAGES_SQL = """
WITH s AS (SELECT DISTINCT epoch_ms("timestamp") // 1000 AS second FROM event_topic WHERE key IS NOT NULL),
g AS (SELECT second, lag(second) OVER (ORDER BY second) AS before FROM s)
SELECT (before + 1) * 1000 AS start_ms, second * 1000 AS end_ms, second - before - 1 AS missing
FROM g WHERE second > before + 1
"""


def events_topic(spark: SparkSession, base: str) -> DataFrame:
    """The events topic snapshot with the record envelope."""
    return read_topic(spark, table_path(base, "event_topic"))


def window_counts(spark: SparkSession, base: str, size_ms: int = W.TEN_SECONDS_MS) -> DataFrame:
    """Global count per event-time window as (window start, count) text records."""
    return W.as_text_records(W.window_counts(events_topic(spark, base), size_ms))


def window_changelog(spark: SparkSession, base: str, size_ms: int = W.TEN_SECONDS_MS) -> DataFrame:
    """Running window count emitted per record (partition, offset, key, value)."""
    return W.count_changelog(events_topic(spark, base), size_ms)


def window_counts_per_key(spark: SparkSession, base: str, size_ms: int = W.TEN_SECONDS_MS) -> DataFrame:
    """Counts per 10-second window and record key, the keyed alternative to the global count."""
    return W.window_counts_per_key(events_topic(spark, base), size_ms)


def window_counts_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Global count per one-hour event-time window."""
    return W.window_counts_timestamps(events_topic(spark, base), W.ONE_HOUR_MS)


def window_counts_distinct_records(spark: SparkSession, base: str, size_ms: int = W.TEN_SECONDS_MS) -> DataFrame:
    """Window counts where records sent more than once count once."""
    return W.distinct_record_counts(events_topic(spark, base), size_ms)


def event_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """When each record of the events topic reached the broker."""
    return read_table(spark, base, "event_arrivals", EVENT_ARRIVALS)


def window_counts_final_only(
    spark: SparkSession, base: str, size_ms: int = W.TEN_SECONDS_MS, grace_ms: int = W.TEN_SECONDS_MS
) -> DataFrame:
    """Counts of closed windows only, as text records, without what came after the grace period."""
    return W.as_text_records(W.final_window_counts(events_topic(spark, base), event_arrivals(spark, base), size_ms, grace_ms))


def grace_period_losses(spark: SparkSession, base: str, grace_seconds: Sequence[int] = (0, 10, 60, 600, 3600, 86400)) -> DataFrame:
    """Records and windows that final-only counts would lose under several grace periods."""
    return W.grace_losses(events_topic(spark, base), event_arrivals(spark, base), grace_seconds)


def late_ticks(spark: SparkSession, base: str) -> DataFrame:
    """Records that arrived after a later-stamped record of their partition, and by how much."""
    return late_records(events_topic(spark, base))


def tick_outages(spark: SparkSession, base: str) -> DataFrame:
    """When the producers that send a tick each second were silent, and how many ticks are missing."""
    return W.outages(events_topic(spark, base))


def event_label_audit(spark: SparkSession, base: str) -> DataFrame:
    """Each tick's payload label checked against its record key and time."""
    return audit_tick_labels(events_topic(spark, base))


def run_window_counts(spark: SparkSession, input_topic: str, output_topic: str, size_ms: int = W.TEN_SECONDS_MS) -> None:
    """Batch window counts from an events topic, written as key/value records to a counts topic."""
    counts = W.as_text_records(W.window_counts(read_topic(spark, input_topic), size_ms))
    append_topic(to_records(counts, "key", "value"), output_topic)
