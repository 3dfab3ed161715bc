"""Jobs that maintain tables: the latest-age view and the landed persons table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions import full_name, local_date
from streamlens.operators.history import key_history
from streamlens.operators.views import key_states, merge_key_states, visible_view
from streamlens.plans.ages import decoded_persons_json
from streamlens.plans.publish import decoded_persons_avro
from streamlens.schemas import GROUP_OFFSETS
from streamlens.sources.offsets import OffsetRanges, latest_commits, records_after_commits
from streamlens.sources.sinks import append_new_positions, last_step, latest_version, side_table, write_version
from streamlens.sources.tables import fresh_dir, table_path
from streamlens.sources.topics import read_topic

# DuckDB statement of the latest-value view of the ages topic.
AGES_LATEST_VIEW_SQL = """
WITH k AS (
  SELECT decode(key) AS key, "partition", "offset", decode(value) AS value, "timestamp" FROM age_topic WHERE key IS NOT NULL
), s AS (
  SELECT key, arg_max(value, ("partition", "offset")) AS value, arg_max("timestamp", ("partition", "offset")) AS "timestamp",
         bool_or(true) AS any_row, count(*) AS records,
         arg_max(value IS NULL, ("partition", "offset")) AS deleted
  FROM k GROUP BY key
)
SELECT key, value, "timestamp", records FROM s WHERE NOT deleted
"""

PERSON_TABLE_COLUMNS = [
    "topic", "partition", "offset", "firstName", "lastName", "birthDate", "city", "ipAddress", "timestamp", "day",
]


def ages_latest_view(spark: SparkSession, base: str) -> DataFrame:
    """Current age per name: last ages-topic record per key, tombstones delete."""
    return visible_view(key_states(read_topic(spark, table_path(base, "age_topic"))))


def new_records(spark: SparkSession, topic: str, table: str, most: int | None = None) -> tuple[DataFrame, OffsetRanges, DataFrame]:
    """What a versioned table has not seen of a topic, the ranges that covers, and the table's marks after it.

    The marks are part of each version, so a table's content and what it was made from can't part.
    """
    records, marks = read_topic(spark, topic), side_table(spark, table, "version", "marks")
    marks = spark.createDataFrame([], GROUP_OFFSETS) if marks is None else marks
    first = records.select("topic").where(F.col("topic").isNotNull()).first()
    name = first[0] if first else ""
    ranges = OffsetRanges(records_after_commits(records, marks, "table", name), most)
    if ranges:
        marks = latest_commits(marks.unionByName(ranges.commits("table")))
    return ranges.of(records), ranges, marks


def run_ages_latest_view(spark: SparkSession, ages_topic: str, view_path: str, most: int | None = None) -> int | None:
    """Upsert the latest value per key from an ages topic into a versioned view.

    Only records past the positions merged before are applied, at most ``most`` offsets of
    each partition, so re-running over the same topic leaves the view unchanged. Returns the
    view's version; readers use :func:`read_latest_view`.
    """
    records, new, marks = new_records(spark, ages_topic, view_path, most)
    if not new:
        return last_step(spark, view_path, "version")
    return write_version(merge_key_states(latest_version(spark, view_path), key_states(records)), view_path, {"marks": marks})


def read_latest_view(spark: SparkSession, view_path: str) -> DataFrame:
    """The current content of a view maintained by run_ages_latest_view."""
    states = latest_version(spark, view_path)
    if states is None:
        raise FileNotFoundError(view_path)
    return visible_view(states)


def latest_view_rerun(spark: SparkSession, base: str, first_run: int = 1000) -> DataFrame:
    """The stored view of current ages after three runs: over part of the topic, over the rest, and over nothing new."""
    view, topic = fresh_dir(spark, "ages-view"), table_path(base, "age_topic")
    for most in (first_run, None, None):
        run_ages_latest_view(spark, topic, view, most)
    return read_latest_view(spark, view)


def decoded_person_records(spark: SparkSession, base: str) -> DataFrame:
    """Both person topics decoded into one frame with ``valid``, ``reason`` and ``day``."""
    cols = ["topic", "partition", "offset", "firstName", "lastName", "birthDate", "city", "ipAddress", "timestamp", "valid", "reason"]
    decoded = [decoded_persons_json(spark, base).select(*cols), decoded_persons_avro(spark, base).select(*cols)]
    return reduce(DataFrame.unionByName, decoded).withColumn("day", local_date("timestamp"))


def run_ingest_persons(spark: SparkSession, base: str, table: str, quarantine: str) -> int:
    """Land both person topics into ``table`` partitioned by day, merging by position.

    Payloads are decoded once: the decoded records are checkpointed and both
    the persons table and the quarantine are written from that copy.
    Returns the number of persons appended.
    """
    decoded = decoded_person_records(spark, base).checkpoint(eager=True)
    bad = decoded.where(~F.col("valid")).select("topic", "partition", "offset", "reason", "timestamp")
    append_new_positions(spark, bad, quarantine, ["topic", "partition", "offset"])
    rows = decoded.where(F.col("valid")).select(*PERSON_TABLE_COLUMNS)
    return append_new_positions(spark, rows, table, ["topic", "partition", "offset"], ["day"])


def ingest_persons(spark: SparkSession, base: str) -> DataFrame:
    """Land both person topics in a fresh day-partitioned table and read it back."""
    target = fresh_dir(spark, "persons")
    run_ingest_persons(spark, base, f"{target}/table", f"{target}/quarantine")
    return spark.read.parquet(f"{target}/table").select(*PERSON_TABLE_COLUMNS)


def person_history(spark: SparkSession, base: str) -> DataFrame:
    """Which birth date, city and IP address each name had, and from when to when, by both person topics."""
    valid = decoded_person_records(spark, base).where(F.col("valid")).withColumn("key", full_name("firstName", "lastName"))
    return key_history(valid, ["birthDate", "city", "ipAddress"], ["topic", "partition", "offset"])
