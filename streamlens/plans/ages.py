"""Ages jobs: persons topic (JSON) or roster -> (full name, age) records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions import age_years
from streamlens.operators.persons import ages_records, roster_ages
from streamlens.schemas import PERSON_ROSTER
from streamlens.sources.json_codec import decode_person_json
from streamlens.sources.tables import read_table, spread, table_path
from streamlens.sources.topics import append_topic, read_topic, to_records

AS_OF = date(2025, 2, 28)

# DuckDB statement of roster ages as of 2025-02-28 in UTC.
AGES_FROM_ROSTER_SQL = """
SELECT person_id,
       coalesce(firstName, 'null') || ' ' || coalesce(lastName, 'null') AS key,
       CAST(CAST(trunc((20250228 - (year(birthDate AT TIME ZONE 'UTC') * 10000 + month(birthDate AT TIME ZONE 'UTC') * 100
                        + day(birthDate AT TIME ZONE 'UTC'))) / 10000) AS BIGINT) AS VARCHAR) AS value
FROM person_roster
"""


def persons_json_topic(spark: SparkSession, base: str) -> DataFrame:
    """The JSON persons topic snapshot with the record envelope."""
    return read_topic(spark, table_path(base, "person_json_topic"))


def persons_json_for_decoding(spark: SparkSession, base: str) -> DataFrame:
    """The JSON persons topic spread over all cores, ready for decoding."""
    return spread(persons_json_topic(spark, base))


def decoded_persons_json(spark: SparkSession, base: str) -> DataFrame:
    """Every JSON persons-topic record decoded, with ``valid`` and ``reason``."""
    return decode_person_json(persons_json_for_decoding(spark, base))


def decode_person_json_job(spark: SparkSession, base: str) -> DataFrame:
    """Typed person rows of the JSON persons topic, one per record."""
    return decoded_persons_json(spark, base).select(
        "partition", "offset", "firstName", "lastName", "birthDate", "city", "ipAddress", "valid"
    )


def json_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Undecodable JSON persons-topic records with one reason each."""
    return (
        decoded_persons_json(spark, base)
        .where(~F.col("valid"))
        .select("partition", "offset", "reason", F.col("value").cast("string").alias("raw"))
    )


def ages_json(
    spark: SparkSession,
    base: str,
    as_of: date = AS_OF,
    zone: str = "UTC",
    on_error: str = "null",
) -> DataFrame:
    """The ages job over the JSON persons topic, one output per input record.

    ``on_error="null"`` turns invalid payloads into tombstones keeping the
    record key; ``on_error="fail"`` stops the job on the first one.
    """
    return ages_records(decoded_persons_json(spark, base), as_of, zone, on_error)


def ages_json_lenient(spark: SparkSession, base: str) -> DataFrame:
    """Ages of every JSON persons-topic record as of 2025-02-28 in UTC; invalid payloads become tombstones keeping the record key."""
    return ages_json(spark, base, AS_OF, "UTC", "null")


def ages_json_strict(spark: SparkSession, base: str) -> DataFrame:
    """The same ages job, stopping with an error at the first invalid or null payload."""
    return ages_json(spark, base, AS_OF, "UTC", "fail")


def run_ages_json(
    spark: SparkSession,
    input_topic: str,
    output_topic: str,
    quarantine: str | None = None,
    as_of: date = AS_OF,
    zone: str = "UTC",
    on_error: str = "null",
) -> None:
    """Batch ages job from a persons topic to an ages topic.

    Output records keep the input record's timestamp. With a ``quarantine``
    path, invalid records are also written there with their reason.
    """
    decoded = decode_person_json(read_topic(spark, input_topic))
    if quarantine is not None:
        decoded = decoded.persist()
        decoded.where(~F.col("valid")).select(
            "partition", "offset", "reason", F.col("value").cast("string").alias("raw"), "timestamp"
        ).write.mode("append").parquet(quarantine)
    out = ages_records(decoded, as_of, zone, on_error)
    append_topic(to_records(out, "key", "value", "timestamp", ("partition", "offset")), output_topic)
    if quarantine is not None:
        decoded.unpersist()


def person_roster(spark: SparkSession, base: str) -> DataFrame:
    """The typed person roster."""
    return read_table(spark, base, "person_roster", PERSON_ROSTER)


def ages_from_roster(spark: SparkSession, base: str, as_of: date = AS_OF, zone: str = "UTC") -> DataFrame:
    """Ages of roster persons: person_id, full name, age as text."""
    return roster_ages(person_roster(spark, base), as_of, zone)


def ages_in_zone(
    spark: SparkSession, base: str, as_of: date = AS_OF, zone: str = "America/New_York"
) -> DataFrame:
    """Roster ages with each birth date taken in a local time zone."""
    return person_roster(spark, base).select("person_id", age_years("birthDate", as_of, zone).alias("age"))
