"""Latency monitor jobs over the persons topic (inputs) and ages topic (outputs)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions import epoch_ms, full_name, utf8_text
from streamlens.operators import latency as L
from streamlens.plans.ages import decoded_persons_json
from streamlens.sources.json_codec import decode_person_json
from streamlens.sources.tables import shared_dir, spread, table_path
from streamlens.sources.topics import read_topic


def person_inputs(spark: SparkSession, base: str) -> DataFrame:
    """Valid persons-topic records keyed by full name, with ``in_ms``."""
    return named_inputs(decoded_persons_json(spark, base))


def named_inputs(decoded: DataFrame) -> DataFrame:
    """Valid decoded records keyed by full name, with ``in_ms``."""
    return decoded.where(F.col("valid")).select(
        "partition",
        "offset",
        full_name("firstName", "lastName").alias("key"),
        epoch_ms("timestamp").alias("in_ms"),
        "timestamp",
        "birthDate",
    )


def age_outputs(spark: SparkSession, base: str) -> DataFrame:
    """Every ages-topic record with its key and value as text and ``out_ms``."""
    return text_outputs(read_topic(spark, table_path(base, "age_topic")))


def text_outputs(ages: DataFrame) -> DataFrame:
    """Ages records with key and value as text and ``out_ms``."""
    return ages.select(
        "partition",
        "offset",
        utf8_text("key").alias("key"),
        utf8_text("value").alias("value"),
        "timestamp",
        epoch_ms("timestamp").alias("out_ms"),
    )


def processor_latency(spark: SparkSession, base: str) -> DataFrame:
    """Each ages-topic record's time minus the latest same-name input at or before it."""
    res = L.match_outputs(age_outputs(spark, base), person_inputs(spark, base).drop("birthDate"))
    return res.select("partition", "offset", "key", "out_ms", "in_ms", "latency_ms", "matched")


def topics_latency(spark: SparkSession, persons_topic: str, ages_topic: str) -> DataFrame:
    """The latency of each record in an ages topic, by the persons topic it was made from."""
    inputs = named_inputs(decode_person_json(spread(read_topic(spark, persons_topic)))).drop("birthDate")
    return L.match_outputs(text_outputs(read_topic(spark, ages_topic)), inputs)


def latency_report(spark: SparkSession, base: str) -> DataFrame:
    """The monitor's text line per ages-topic record: its latency, or that its name was not found."""
    return L.report_lines(processor_latency(spark, base))


def unanswered_inputs(spark: SparkSession, base: str) -> DataFrame:
    """Valid persons-topic records that no ages-topic record with the same name follows."""
    return L.unanswered(person_inputs(spark, base), age_outputs(spark, base))


def latency_hourly_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per hour of output time: outputs, matches, misses and minimum, mean and maximum latency."""
    return L.hourly_summary(processor_latency(spark, base))


def latency_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    """Per hour: approximate median, 90th and 99th percentile of matched latencies."""
    return L.hourly_quantiles(processor_latency(spark, base))


def age_output_audit(spark: SparkSession, base: str) -> DataFrame:
    """Ages-topic values checked against the age recomputed from the matched input."""
    matched = L.match_outputs(age_outputs(spark, base), person_inputs(spark, base), with_birth=True)
    return L.audit_ages(matched)


def daily_ages_report(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day: records that the ages job received, could not read or never answered, and its results, unmatched and wrong ones."""
    shared_dir(spark)
    received = decoded_persons_json(spark, base).select(
        "partition", "offset", full_name("firstName", "lastName").alias("key"), epoch_ms("timestamp").alias("in_ms"), "timestamp", "birthDate", "valid"
    )
    # Payloads are decoded once for all three uses.
    return L.daily_report(received.checkpoint(eager=True), age_outputs(spark, base))


def latest_input_per_name(spark: SparkSession, base: str) -> DataFrame:
    """The monitor's lookup table: time and position of each name's latest valid input."""
    return L.latest_per_key(person_inputs(spark, base))


def distinct_names_approx(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day: valid input records and an estimate of distinct full names."""
    return L.distinct_keys_per_day(person_inputs(spark, base))


def top_input_names(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """The names with most valid input records and their share, to expose key skew."""
    return L.top_keys(person_inputs(spark, base), n)
