"""Avro jobs and publishing jobs: decode, quarantine, mirror and publish persons."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.operators.persons import ages_records, synthetic_persons as make_persons
from streamlens.plans.ages import AS_OF, decoded_persons_json, person_roster
from streamlens.schemas import PERSON_FIELDS, SCHEMA_REGISTRY
from streamlens.sources.avro_codec import decode_person_avro, null_field, with_person_avro
from streamlens.operators.records import label_ticks
from streamlens.sources.json_codec import decode_person_json, person_json
from streamlens.sources.sinks import path_exists
from streamlens.sources.tables import fresh_dir, read_table, spread, table_path
from streamlens.sources.topics import append_topic, read_topic, to_records


def schema_registry(spark: SparkSession, base: str) -> DataFrame:
    """The schema registry table (schema id, subject, version, Avro schema text)."""
    return read_table(spark, base, "schema_registry", SCHEMA_REGISTRY)


def registered_schema(registry: DataFrame, schema_id: int) -> str:
    """Schema text of one registered id (a single small row read on the driver)."""
    row = registry.where(F.col("schema_id") == schema_id).select("schema").first()
    if row is None:
        raise KeyError(f"schema id {schema_id} is not registered")
    return row[0]


def decoded_persons_avro(spark: SparkSession, base: str) -> DataFrame:
    """Every Avro persons-topic record decoded by its writer schema, with valid and reason."""
    topic = spread(read_topic(spark, table_path(base, "person_avro_topic")))
    return decode_person_avro(topic, schema_registry(spark, base))


def decode_person_avro_job(spark: SparkSession, base: str) -> DataFrame:
    """Typed person rows of the Avro persons topic, one per record."""
    return decoded_persons_avro(spark, base).select(
        "partition", "offset", "schema_id", "firstName", "lastName", "birthDate", "city", "ipAddress", "valid"
    )


def avro_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Undecodable Avro persons-topic records with one reason each."""
    d = decoded_persons_avro(spark, base).where(~F.col("valid"))
    sid = F.when(F.col("reason").isin("unknown_schema", "bad_body"), F.col("schema_id"))
    return d.select("partition", "offset", "reason", sid.alias("schema_id"), F.octet_length("value").alias("length"))


def ages_avro(
    spark: SparkSession, base: str, as_of: date = AS_OF, zone: str = "UTC", on_error: str = "null"
) -> DataFrame:
    """The ages job over the Avro persons topic, one output per input record."""
    return ages_records(decoded_persons_avro(spark, base), as_of, zone, on_error)


def ages_avro_strict(spark: SparkSession, base: str) -> DataFrame:
    """The Avro ages job, stopping with an error at the first undecodable or null payload."""
    return ages_avro(spark, base, AS_OF, "UTC", "fail")


def avro_to_json_mirror(spark: SparkSession, base: str) -> DataFrame:
    """Valid Avro person records re-published as unkeyed JSON records with their times."""
    d = decoded_persons_avro(spark, base).where(F.col("valid"))
    return d.select(
        "partition", "offset", F.lit(None).cast("string").alias("key"), person_json().alias("value"), "timestamp"
    )


def json_to_avro_mirror(spark: SparkSession, base: str, schema_id: int = 1) -> DataFrame:
    """Valid, complete JSON person records re-encoded as framed Avro records."""
    schema = registered_schema(schema_registry(spark, base), schema_id)
    d = decoded_persons_json(spark, base).where(F.col("valid") & null_field().isNull())
    d = d.select("partition", "offset", "timestamp", *PERSON_FIELDS)
    return with_person_avro(d, schema, schema_id).select("partition", "offset", "value", "timestamp")


def publish_persons_json(spark: SparkSession, base: str) -> DataFrame:
    """Roster persons as unkeyed JSON records: person_id, key (null), value."""
    roster = person_roster(spark, base)
    return roster.select("person_id", F.lit(None).cast("string").alias("key"), person_json().alias("value"))


def publish_persons_avro(spark: SparkSession, base: str, schema_id: int = 1) -> DataFrame:
    """Roster persons with no null field as framed Avro records: person_id, value."""
    schema = registered_schema(schema_registry(spark, base), schema_id)
    roster = person_roster(spark, base).where(null_field().isNull())
    return with_person_avro(roster, schema, schema_id).select("person_id", "value")


def avro_publish_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Roster rows that cannot be published as Avro, naming the first null field."""
    roster = person_roster(spark, base)
    return roster.where(null_field().isNotNull()).select("person_id", null_field().alias("null_field"))


def run_publish_persons(
    spark: SparkSession,
    source: DataFrame,
    topic: str,
    encoding: str = "json",
    registry: DataFrame | None = None,
    schema_id: int = 1,
    quarantine: str | None = None,
) -> None:
    """Append persons from a typed table to a topic as unkeyed JSON or framed Avro records."""
    if encoding == "json":
        append_topic(to_records(source, None, person_json()), topic)
        return
    if registry is None:
        raise ValueError("Avro publishing needs the schema registry")
    schema = registered_schema(registry, schema_id)
    if quarantine is not None:
        source.where(null_field().isNotNull()).withColumn("null_field", null_field()).write.mode("append").parquet(
            quarantine
        )
    ok = with_person_avro(source.where(null_field().isNull()), schema, schema_id, "_payload")
    append_topic(to_records(ok, None, "_payload"), topic)


def new_persons(persons: DataFrame, published: DataFrame) -> DataFrame:
    """Persons with a birth date that equal none of ``published``, and of equal ones only that with the least ``person_id``.

    Persons are equal when all five fields are, nulls included, with birth dates cut to the
    millisecond, as topics hold them. Both sides meet in one aggregate, so copies are merged
    before the shuffle.
    """
    fields = [F.timestamp_millis(F.unix_millis(f)).alias(f) if f == "birthDate" else f for f in PERSON_FIELDS]
    wanted = persons.where(F.col("birthDate").isNotNull()).select("person_id", *fields, F.lit(False).alias("known"))
    known = published.select(F.lit(None).cast("long").alias("person_id"), *fields, F.lit(True).alias("known"))
    people = wanted.unionByName(known).groupBy(*PERSON_FIELDS).agg(F.min("person_id").alias("person_id"), F.max("known").alias("known"))
    return people.where(~F.col("known")).select("person_id", *PERSON_FIELDS)


def run_publish_new_persons(spark: SparkSession, persons: DataFrame, topic: str, others: Sequence[str] = ()) -> bool:
    """Append those persons to a JSON topic that neither it nor ``others`` hold; returns whether there were any."""
    topics = [t for t in (topic, *others) if path_exists(spark, t)]
    published = persons.select(*PERSON_FIELDS).limit(0)
    if topics:
        records = reduce(DataFrame.unionByName, [read_topic(spark, t) for t in topics])
        published = decode_person_json(spread(records)).where(F.col("valid"))
    new = new_persons(persons, published).checkpoint(eager=True)
    if new.isEmpty():
        return False
    append_topic(to_records(new, None, person_json(), keep=["person_id"]), topic)
    return True


def publish_new_persons(spark: SparkSession, base: str) -> DataFrame:
    """Records of the roster persons who were not on the persons topic yet, after two runs; the second one adds none."""
    topic, roster = f"{fresh_dir(spark, 'new-persons')}/persons", person_roster(spark, base)
    while run_publish_new_persons(spark, roster, topic, [table_path(base, "person_json_topic")]):
        pass
    columns = "person_id long, key binary, value binary"
    sent = spark.read.schema(columns).parquet(topic) if path_exists(spark, topic) else spark.createDataFrame([], columns)
    return sent.select("person_id", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def synthetic_persons(spark: SparkSession, base: str, seed: int = 42, as_of: date = AS_OF) -> DataFrame:
    """Synthetic persons, as many as the roster has rows (only its count is read)."""
    n = person_roster(spark, base).count()
    return make_persons(spark, n, seed, as_of)


def publish_synthetic_persons(spark: SparkSession, base: str, seed: int = 42, as_of: date = AS_OF) -> DataFrame:
    """The producer job: synthetic persons as unkeyed JSON records (id, key, value)."""
    persons = synthetic_persons(spark, base, seed, as_of)
    return persons.select("id", F.lit(None).cast("string").alias("key"), person_json().alias("value"))


def run_ages_avro(
    spark: SparkSession,
    input_topic: str,
    registry: DataFrame,
    output_topic: str,
    quarantine: str | None = None,
    as_of: date = AS_OF,
    zone: str = "UTC",
    on_error: str = "null",
) -> None:
    """Batch Avro ages job: framed persons topic -> ages topic, invalid records quarantined."""
    decoded = decode_person_avro(spread(read_topic(spark, input_topic)), registry)
    if quarantine is not None:
        decoded = decoded.checkpoint(eager=True)
        decoded.where(~F.col("valid")).select(
            "partition", "offset", "reason", "schema_id", F.octet_length("value").alias("length"), "timestamp"
        ).write.mode("append").parquet(quarantine)
    out = ages_records(decoded, as_of, zone, on_error)
    append_topic(to_records(out, "key", "value", "timestamp", ("partition", "offset")), output_topic)


def run_avro_to_json_mirror(
    spark: SparkSession, input_topic: str, registry: DataFrame, output_topic: str, quarantine: str
) -> None:
    """Mirror an Avro persons topic into a JSON persons topic, keeping record times."""
    decoded = decode_person_avro(spread(read_topic(spark, input_topic)), registry).checkpoint(eager=True)
    decoded.where(~F.col("valid")).select(
        "partition", "offset", "reason", "schema_id", F.octet_length("value").alias("length"), "timestamp"
    ).write.mode("append").parquet(quarantine)
    good = decoded.where(F.col("valid"))
    append_topic(to_records(good, None, person_json(), "timestamp"), output_topic)


def run_json_to_avro_mirror(
    spark: SparkSession,
    input_topic: str,
    registry: DataFrame,
    output_topic: str,
    quarantine: str,
    schema_id: int = 1,
) -> None:
    """Re-encode a JSON persons topic as framed Avro records, keeping record times.

    Invalid payloads and persons with a null field (which schema version 1
    cannot hold) go to the quarantine with their reason.
    """
    schema = registered_schema(registry, schema_id)
    decoded = decode_person_json(spread(read_topic(spark, input_topic))).checkpoint(eager=True)
    reason = F.coalesce(F.col("reason"), F.concat(F.lit("null_field:"), null_field()))
    decoded.where(~F.col("valid") | null_field().isNotNull()).select(
        "partition", "offset", reason.alias("reason"), "timestamp"
    ).write.mode("append").parquet(quarantine)
    good = decoded.where(F.col("valid") & null_field().isNull())
    encoded = with_person_avro(good, schema, schema_id, "_payload")
    append_topic(to_records(encoded, None, "_payload", "timestamp"), output_topic)


def run_publish_ticks(events: DataFrame, time_col: str, topic: str) -> None:
    """Publish event times as tick records (key second, value window,second,label) stamped with the event time."""
    ticks = label_ticks(events, F.unix_millis(F.col(time_col)))
    append_topic(to_records(ticks, "key", "value", "timestamp"), topic)
