"""Consumer-group offsets: resume points, unread records and lag.

A commit says that a group has processed a topic partition up to, but not
including, ``next_offset``. The latest commit per (group, topic, partition)
is the one with the greatest ``committed_at``, ties broken by the greatest
``next_offset``; it is the resume point of a restarted job.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.sources.tables import broadcast_checked

# Where a group starts on a partition it never committed: consumers of the
# ages jobs read from the earliest record, the window and latency jobs from
# the end of the partition.
START_WITHOUT_COMMIT = {
    "ages-processor": "earliest",
    "ages-avro-processor": "earliest",
    "window-counter": "latest",
    "latency-monitor": "latest",
}


def latest_commits(offsets: DataFrame) -> DataFrame:
    """One row per (group_id, topic, partition): next_offset and committed_at of the latest commit."""
    latest = offsets.groupBy("group_id", "topic", "partition").agg(
        F.max(F.struct("committed_at", "next_offset")).alias("_c")
    )
    return latest.select(
        "group_id",
        "topic",
        "partition",
        F.col("_c.next_offset").alias("next_offset"),
        F.col("_c.committed_at").alias("committed_at"),
    )


def _start_policy(groups: DataFrame, start_without_commit: Mapping[str, str], default: str) -> DataFrame:
    policy = F.lit(default)
    for g, p in start_without_commit.items():
        policy = F.when(F.col("group_id") == g, F.lit(p)).otherwise(policy)
    return groups.withColumn("_start", policy)


def unread_records(
    records: DataFrame,
    offsets: DataFrame,
    start_without_commit: Mapping[str, str] = START_WITHOUT_COMMIT,
    default_start: str = "earliest",
) -> DataFrame:
    """Records each group has not processed yet, one row per (group, record).

    Only (group, topic) pairs present in ``offsets`` are considered. On a
    partition the group committed, records from the committed offset on are
    unread; on a partition it never committed, all records are unread when
    the group starts at ``earliest`` and none when it starts at ``latest``.
    ``records`` carries the envelope columns including ``topic``.
    """
    commits = latest_commits(offsets)
    groups = _start_policy(offsets.select("group_id", "topic").distinct(), start_without_commit, default_start)
    # One row per (group, record): a record is read once by every group of its
    # topic. Both lookups are keyed by topic or topic partition, which a large
    # share of the records may have in common, so they are broadcast (their
    # size is bounded by groups x partitions and checked).
    per_group = records.join(broadcast_checked(groups), "topic")
    resume = broadcast_checked(commits.select("group_id", "topic", "partition", "next_offset"))
    with_commit = per_group.join(resume, ["group_id", "topic", "partition"], "left")
    unread = F.when(F.col("next_offset").isNotNull(), F.col("offset") >= F.col("next_offset")).otherwise(
        F.col("_start") == F.lit("earliest")
    )
    return with_commit.where(unread).drop("next_offset", "_start")


def records_after_commits(
    records: DataFrame,
    offsets: DataFrame,
    group_id: str,
    topic: str,
    start_without_commit: Mapping[str, str] = START_WITHOUT_COMMIT,
    default_start: str = "earliest",
) -> DataFrame:
    """Records of one topic that one group has not processed, for a scheduled run.

    Per partition, records at or after the latest committed ``next_offset``. On a partition
    the group never committed, every record when the group starts at ``earliest``, else none.
    The group's positions, one a partition, are read first and become literals of the filter,
    so the scan skips files and row groups that the group has processed.
    """
    own = latest_commits(offsets.where((F.col("group_id") == group_id) & (F.col("topic") == topic)))
    positions = [(r.partition, r.next_offset) for r in own.select("partition", "next_offset").collect()]
    unread = F.lit(False)
    if start_without_commit.get(group_id, default_start) == "earliest":
        unread = F.col("partition").isNull() | ~F.col("partition").isin([p for p, _ in positions])
    for partition, next_offset in positions:
        unread = unread | ((F.col("partition") == partition) & (F.col("offset") >= next_offset))
    return records.where(unread)


def partition_ends(records: DataFrame) -> DataFrame:
    """End offset (last offset + 1) of each (topic, partition) holding records."""
    return records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))


def consumer_lag(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """Per committed (group, topic, partition): committed offset, end offset and lag."""
    commits = latest_commits(offsets)
    ends = partition_ends(records)
    joined = commits.join(ends, ["topic", "partition"], "left")
    return joined.select(
        "group_id",
        "topic",
        "partition",
        F.col("next_offset").alias("committed_offset"),
        "committed_at",
        "end_offset",
        (F.col("end_offset") - F.col("next_offset")).alias("lag"),
    )


def next_commits(processed: DataFrame, group_id: str, committed_at=None) -> DataFrame:
    """Commit rows after a run: per topic partition, one past the last offset processed."""
    at = F.current_timestamp() if committed_at is None else F.lit(committed_at)
    return processed.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset")).select(
        F.lit(group_id).alias("group_id"), "topic", "partition", "next_offset", at.alias("committed_at")
    )


class OffsetRanges:
    """The stretch of a topic that one run reads: per partition, from one offset up to another.

    Fixed before the run, so records that arrive meanwhile wait for the next one and the
    position to commit is known without keeping a copy of what was read. ``most`` limits
    the offsets that the run covers in each partition.
    """

    def __init__(self, unread: DataFrame, most: int | None = None) -> None:
        found = unread.groupBy("topic", "partition").agg(F.min("offset").alias("start"), F.max("offset").alias("last")).collect()
        self.ranges = [(r.topic, r.partition, r.start, min(r.last + 1, r.start + most) if most else r.last + 1) for r in found]
        self.spark = unread.sparkSession

    def __bool__(self) -> bool:
        return bool(self.ranges)

    def of(self, records: DataFrame) -> DataFrame:
        """The records in these ranges; the bounds are literals, so a scan skips what lies outside."""
        chosen = F.lit(False)
        for _, partition, start, end in self.ranges:
            chosen = chosen | ((F.col("partition") == partition) & (F.col("offset") >= start) & (F.col("offset") < end))
        return records.where(chosen)

    def commits(self, group_id: str) -> DataFrame:
        """The group's commits once the run is done."""
        rows = [(group_id, topic, partition, end) for topic, partition, _, end in self.ranges]
        commits = self.spark.createDataFrame(rows, "group_id string, topic string, partition int, next_offset long")
        return commits.withColumn("committed_at", F.current_timestamp())
