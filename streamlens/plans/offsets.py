"""Consumer-group jobs: unread records, lag and one incremental ages run."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions import utf8_text
from streamlens.operators.persons import ages_records
from streamlens.plans.ages import AS_OF, person_roster
from streamlens.plans.latency import topics_latency
from streamlens.plans.publish import run_publish_persons
from streamlens.plans.records import all_topics
from streamlens.schemas import GROUP_OFFSETS, SCHEMA_REGISTRY
from streamlens.sources import offsets as O
from streamlens.sources.avro_codec import decode_person_avro
from streamlens.sources.json_codec import decode_person_json
from streamlens.sources.sinks import append_new_positions, path_exists
from streamlens.sources.tables import fresh_dir, read_table, spread, table_path
from streamlens.sources.topics import commit_records, group_positions, read_topic, stage_records, to_records

# DuckDB statement of the records each group has not processed yet.
TOPIC_RESUME_SQL = """
WITH r AS (
  SELECT * FROM person_json_topic UNION ALL SELECT * FROM person_avro_topic
  UNION ALL SELECT * FROM age_topic UNION ALL SELECT * FROM event_topic
), c AS (
  SELECT group_id, topic, "partition", arg_max(next_offset, (committed_at, next_offset)) AS next_offset
  FROM group_offsets GROUP BY ALL
), g AS (SELECT DISTINCT group_id, topic FROM group_offsets)
SELECT g.group_id, r.topic, r."partition", r."offset", r."timestamp"
FROM r JOIN g ON r.topic = g.topic
LEFT JOIN c ON c.group_id = g.group_id AND c.topic = r.topic AND c."partition" = r."partition"
WHERE CASE WHEN c.next_offset IS NOT NULL THEN r."offset" >= c.next_offset
           ELSE g.group_id IN ('ages-processor', 'ages-avro-processor') END
"""

# DuckDB statement of the lag per committed group, topic and partition.
CONSUMER_LAG_SQL = """
WITH r AS (
  SELECT topic, "partition", "offset" FROM person_json_topic UNION ALL SELECT topic, "partition", "offset" FROM person_avro_topic
  UNION ALL SELECT topic, "partition", "offset" FROM age_topic UNION ALL SELECT topic, "partition", "offset" FROM event_topic
), e AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM r GROUP BY ALL),
c AS (
  SELECT group_id, topic, "partition",
         arg_max(next_offset, (committed_at, next_offset)) AS committed_offset,
         arg_max(committed_at, (committed_at, next_offset)) AS committed_at
  FROM group_offsets GROUP BY ALL
)
SELECT c.group_id, c.topic, c."partition", c.committed_offset, c.committed_at, e.end_offset,
       e.end_offset - c.committed_offset AS lag
FROM c LEFT JOIN e ON c.topic = e.topic AND c."partition" = e."partition"
"""


def group_offsets(spark: SparkSession, base: str) -> DataFrame:
    """The consumer groups' commit log."""
    return read_table(spark, base, "group_offsets", GROUP_OFFSETS)


def topic_resume(spark: SparkSession, base: str) -> DataFrame:
    """Records each consumer group has not processed yet, from its latest commits."""
    unread = O.unread_records(all_topics(spark, base), group_offsets(spark, base))
    return unread.select("group_id", "topic", "partition", "offset", "timestamp")


def consumer_lag(spark: SparkSession, base: str) -> DataFrame:
    """Per committed group, topic and partition: committed offset, end offset and lag."""
    return O.consumer_lag(all_topics(spark, base), group_offsets(spark, base))


def ages_json_incremental(
    spark: SparkSession,
    base: str,
    group_id: str = "ages-processor",
    as_of: date = AS_OF,
    zone: str = "UTC",
    topic_name: str = "persons",
) -> DataFrame:
    """Ages records of one scheduled run: only records after the group's commits."""
    topic = spread(read_topic(spark, table_path(base, "person_json_topic")))
    unread = O.records_after_commits(topic, group_offsets(spark, base), group_id, topic_name)
    return ages_records(decode_person_json(unread), as_of, zone, "null")


def run_incremental(
    spark: SparkSession,
    input_topic: str,
    output_topic: str,
    group_id: str,
    process: Callable[[DataFrame], DataFrame],
    commits: DataFrame | None = None,
    most: int | None = None,
    dry_run: bool = False,
) -> O.OffsetRanges:
    """One scheduled run from topic to topic: read what is new, append what ``process`` makes of it.

    The group's position is kept in the output topic and committed in one step with the
    records, so a run that stops halfway leaves nothing behind and is simply repeated.
    ``commits`` may hold positions from before, and ``most`` limits the offsets read per partition.
    ``process`` returns ``partition, offset, key, value, timestamp``; where a record comes from is kept
    in ``source_partition`` and ``source_offset``. A dry run writes everything but commits nothing.
    """
    topic = read_topic(spark, input_topic)
    known = [c for c in (group_positions(spark, output_topic), commits) if c is not None]
    positions = reduce(DataFrame.unionByName, known) if known else spark.createDataFrame([], GROUP_OFFSETS)
    first = topic.select("topic").where(F.col("topic").isNotNull()).first()
    unread = O.records_after_commits(topic, positions, group_id, first[0] if first else "", default_start="earliest")
    ranges = O.OffsetRanges(unread, most)
    if ranges:
        out = process(ranges.of(topic))
        source = {"source_partition": F.col("partition"), "source_offset": F.col("offset")}
        records = to_records(out.withColumns(source), "key", "value", "timestamp", ("partition", "offset"), tuple(source))
        staged = stage_records(records, output_topic, ranges.commits(group_id))
        if not dry_run:
            commit_records(spark, output_topic, *staged)
    return ranges


def run_ages_json_incremental(
    spark: SparkSession,
    input_topic: str,
    output_topic: str,
    offsets_table: str | None = None,
    group_id: str = "ages-processor",
    as_of: date = AS_OF,
    zone: str = "UTC",
    most: int | None = None,
) -> int:
    """One scheduled run of the JSON ages job; returns the number of records processed.

    With ``offsets_table``, the run also starts after the commits there and logs its own
    there once it is done.
    """
    commits = spark.read.schema(GROUP_OFFSETS).parquet(offsets_table) if offsets_table else None

    def ages(records: DataFrame) -> DataFrame:
        return ages_records(decode_person_json(spread(records)), as_of, zone, "null")

    done = run_incremental(spark, input_topic, output_topic, group_id, ages, commits, most)
    if not done:
        return 0
    if offsets_table:
        done.commits(group_id).write.mode("append").parquet(offsets_table)
    return done.of(read_topic(spark, input_topic)).count()


def run_ages_avro_incremental(
    spark: SparkSession,
    input_topic: str,
    registry: DataFrame,
    output_topic: str,
    quarantine: str,
    commits: DataFrame | None = None,
    group_id: str = "ages-avro-processor",
    as_of: date = AS_OF,
    zone: str = "UTC",
) -> bool:
    """One scheduled run of the Avro ages job; returns whether there was anything to read.

    Undecodable payloads become tombstones, and go to ``quarantine`` with their reason; a
    repeated run finds them there already.
    """

    def ages(records: DataFrame) -> DataFrame:
        decoded = decode_person_avro(spread(records), registry).checkpoint(eager=True)
        bad = decoded.where(~F.col("valid")).select("topic", "partition", "offset", "reason", "timestamp")
        append_new_positions(spark, bad, quarantine, ["topic", "partition", "offset"])
        return ages_records(decoded, as_of, zone, "null")

    return bool(run_incremental(spark, input_topic, output_topic, group_id, ages, commits))


def ages_avro_incremental(spark: SparkSession, base: str) -> DataFrame:
    """What one scheduled run of the Avro ages job appends, starting from its group's commits."""
    work = fresh_dir(spark, "ages-avro")
    registry = read_table(spark, base, "schema_registry", SCHEMA_REGISTRY)
    output = f"{work}/ages"
    run_ages_avro_incremental(
        spark, table_path(base, "person_avro_topic"), registry, output, f"{work}/quarantine", group_offsets(spark, base)
    )
    return written_records(spark, output)


def written_records(spark: SparkSession, topic: str) -> DataFrame:
    """A job's output with the positions of the input records in place of its own."""
    columns = "source_partition int, source_offset long, key binary, value binary, timestamp timestamp"
    records = spark.read.schema(columns).parquet(topic) if path_exists(spark, topic) else spark.createDataFrame([], columns)
    return records.select(
        F.col("source_partition").alias("partition"),
        F.col("source_offset").alias("offset"),
        utf8_text("key").alias("key"),
        utf8_text("value").alias("value"),
        "timestamp",
    )


def run_topic_by_key(spark: SparkSession, source: str, target: str, most: int | None = None, dry_run: bool = False) -> bool:
    """Copy what is new in a topic to one whose partitions follow the keys; returns whether there was anything."""
    return bool(run_incremental(spark, source, target, "topic-by-key", lambda records: records, most=most, dry_run=dry_run))


def ages_topic_by_key(spark: SparkSession, base: str, first_run: int = 1000) -> DataFrame:
    """The ages topic with each key's records in one partition and in order, and where each came from.

    A first run covers ``first_run`` offsets of each partition. The second one stops before its
    commit, which leaves nothing behind, and the third reads the rest.
    """
    source, target = table_path(base, "age_topic"), f"{fresh_dir(spark, 'ages-by-key')}/ages"
    run_topic_by_key(spark, source, target, first_run)
    run_topic_by_key(spark, source, target, dry_run=True)
    run_topic_by_key(spark, source, target)
    places = "source_partition int, source_offset long, partition int, offset long"
    return spark.read.schema(f"{places}, key binary, value binary, timestamp timestamp").parquet(target).select(
        "source_partition", "source_offset", "partition", "offset", "key", "value", "timestamp"
    )


def publish_to_latency_chain(spark: SparkSession, base: str) -> DataFrame:
    """Roster to persons topic, persons to ages, and how long each age took, through topics that the jobs write.

    The ages job runs again after its first run and finds nothing new.
    """
    work = fresh_dir(spark, "chain")
    persons, ages = f"{work}/persons", f"{work}/ages"
    run_publish_persons(spark, person_roster(spark, base), persons)
    while run_ages_json_incremental(spark, persons, ages):
        pass
    return topics_latency(spark, persons, ages).select("key", "value", "latency_ms", "matched")
