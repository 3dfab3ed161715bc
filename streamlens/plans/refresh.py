"""Scheduled refresh of the current ages: names whose age is missing or out of date get the right one."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions import age_years, local_date
from streamlens.operators.persons import age_of
from streamlens.plans.latency import named_inputs
from streamlens.plans.tables import new_records, run_ages_latest_view
from streamlens.sources.json_codec import decode_person_json
from streamlens.sources.sinks import latest_version, side_table, write_version
from streamlens.sources.tables import fresh_dir, spread, table_path


def latest_persons(inputs: DataFrame) -> DataFrame:
    """Per name the record with the greatest (in_ms, partition, offset)."""
    fields = ["in_ms", "partition", "offset", "birthDate", "due"]
    return inputs.groupBy("key").agg(F.max(F.struct(*fields)).alias("last")).select("key", "last.*")


def run_refresh(spark: SparkSession, persons_topic: str, ages_topic: str, store: str, as_of: date, zone: str = "UTC") -> DataFrame:
    """Bring the view of current ages in ``store`` up to date; returns ``key, old_value, value`` of what was corrected.

    Both topics are read from where the last run stopped. Ages are compared only for names
    with new records in either topic and for those whose birthday has come since they were last looked at;
    a new age in the topic later on replaces a corrected one. The view is written before the list of
    names, so a run that stops in between only compares some names again.
    """
    view, names = f"{store}/view", f"{store}/names"
    changed, _, _ = new_records(spark, ages_topic, view)
    changed = changed.select(F.col("key").cast("string").alias("key")).distinct().checkpoint(eager=True)
    run_ages_latest_view(spark, ages_topic, view)

    records, _, marks = new_records(spark, persons_topic, names)
    # A new record's name is due at once.
    persons = named_inputs(decode_person_json(spread(records))).withColumn("due", F.lit(as_of))
    persons = persons.select("key", "in_ms", "partition", "offset", "birthDate", "due")
    known = latest_version(spark, names)
    known = latest_persons(persons if known is None else known.unionByName(persons))
    known = known.join(changed.withColumn("changed", F.lit(True)), "key", "left").checkpoint(eager=True)
    looked_at = F.col("changed").isNotNull() | (F.col("due") <= F.lit(as_of))

    states = latest_version(spark, view)
    candidates = known.where(looked_at).select("key", age_of("birthDate", as_of, zone).alias("age"), F.timestamp_millis("in_ms").alias("time"))
    wrong = states.join(candidates, "key", "right").where(F.col("value").isNull() | (F.col("value") != F.col("age"))).checkpoint(eager=True)
    if not wrong.isEmpty():
        corrected = wrong.select(
            "key",
            # A name that the topic lacks stands before all of its records.
            F.coalesce("partition", F.lit(-1)).alias("partition"),
            F.coalesce("offset", F.lit(-1)).alias("offset"),
            F.col("age").alias("value"),
            F.coalesce("timestamp", "time").alias("timestamp"),
            F.coalesce("records", F.lit(0)).alias("records"),
        )
        kept = states.join(wrong.select("key"), "key", "left_anti")
        write_version(kept.unionByName(corrected), view, {"marks": side_table(spark, view, "version", "marks")})

    birthday = F.add_months(local_date("birthDate", zone), (age_years("birthDate", as_of, zone) + 1).cast("int") * 12)
    tomorrow = F.lit(as_of + timedelta(days=1))
    # Ages before birth change on other days, so they are looked at every day.
    due = F.when(local_date("birthDate", zone) > F.lit(as_of), tomorrow).otherwise(F.greatest(birthday, tomorrow))
    write_version(known.withColumn("due", F.when(looked_at, due).otherwise(F.col("due"))).drop("changed"), names, {"marks": marks})
    return wrong.select("key", F.col("value").alias("old_value"), F.col("age").alias("value"))


def stale_ages_refresh(spark: SparkSession, base: str, as_of: date = date(2024, 4, 1), zone: str = "UTC") -> DataFrame:
    """Names whose current age is missing or wrong the day after the topics end, with the old and the right age."""
    return run_refresh(spark, table_path(base, "person_json_topic"), table_path(base, "age_topic"), fresh_dir(spark, "ages"), as_of, zone)
