"""Laws the jobs must keep, checked on the regular and the odd tables."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from streamlens.plans import latency as L
from streamlens.plans import offsets as O
from streamlens.plans import records as R
from streamlens.plans import tables as T
from streamlens.plans import windows as W


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def test_changelog_positions_have_no_gaps(spark, base):
    log = W.window_changelog(spark, base).withColumn("v", F.col("value").cast("long"))
    per = log.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"), F.countDistinct("v").alias("d"))
    assert per.where((F.col("lo") != 1) | (F.col("hi") != F.col("n")) | (F.col("d") != F.col("n"))).count() == 0
    counts = W.window_counts(spark, base).select("key", F.col("value").cast("long").alias("n"))
    assert sorted(counts.collect()) == sorted(per.select("key", "n").collect())


def test_copies_account_for_repeated_records(spark, base):
    dups = R.retry_duplicates(spark, base)
    recs = R.all_topics(spark, base)
    for topic in [r.topic for r in recs.select("topic").distinct().collect()]:
        t = recs.where(F.col("topic") == topic)
        distinct = t.select("key", "value", "timestamp").distinct().count()
        d = dups.where(F.col("topic") == topic).agg(F.sum("copies"), F.count(F.lit(1))).first()
        extra = (d[0] or 0) - d[1]
        assert extra == t.count() - distinct


def test_hourly_and_keyed_counts_add_up(spark, base):
    ten = W.window_counts(spark, base).select(F.col("key").cast("long").alias("ms"), F.col("value").cast("long").alias("n"))
    by_hour = ten.groupBy((F.col("ms") - F.pmod("ms", F.lit(3_600_000))).alias("h")).agg(F.sum("n").alias("n"))
    hourly = W.window_counts_hourly(spark, base).select((F.unix_millis("window_start")).alias("h"), F.col("records").alias("n"))
    assert sorted(by_hour.collect()) == sorted(hourly.collect())
    keyed = W.window_counts_per_key(spark, base).groupBy("window_start_ms").agg(F.sum("records").alias("n"))
    assert sorted(keyed.withColumnRenamed("window_start_ms", "ms").collect()) == sorted(ten.collect())
    distinct = W.window_counts_distinct_records(spark, base).withColumnRenamed("window_start_ms", "ms")
    assert distinct.join(ten, "ms").where(F.col("records") > F.col("n")).count() == 0


def test_late_ticks_are_late(spark, base):
    rows = W.late_ticks(spark, base)
    assert rows.where((F.col("late_ms") <= 0) | (F.col("timestamp") >= F.col("max_before"))).count() == 0
    firsts = W.events_topic(spark, base).withColumn(
        "r", F.row_number().over(Window.partitionBy("partition").orderBy("offset"))
    ).where("r = 1").select("partition", "offset")
    assert rows.join(firsts, ["partition", "offset"]).count() == 0


def test_latency_laws(spark, base):
    lat = L.processor_latency(spark, base)
    assert lat.count() == L.age_outputs(spark, base).count()
    assert lat.where(F.col("matched") & (F.col("latency_ms") < 0)).count() == 0
    assert lat.where(F.col("key").isNull() & F.col("matched")).count() == 0
    latest = L.latest_input_per_name(spark, base)
    assert latest.agg(F.sum("records")).first()[0] == L.person_inputs(spark, base).count()


def test_lag_and_resume_agree(spark, base):
    lag = O.consumer_lag(spark, base)
    assert lag.where(F.col("end_offset").isNotNull() & (F.col("lag") != F.col("end_offset") - F.col("committed_offset"))).count() == 0
    resume = O.topic_resume(spark, base)
    committed = lag.select("group_id", "topic", "partition", "committed_offset")
    early = resume.join(committed, ["group_id", "topic", "partition"]).where(F.col("offset") < F.col("committed_offset"))
    assert early.count() == 0


def test_latest_view_has_no_tombstones(spark, base):
    view = T.ages_latest_view(spark, base)
    assert view.where(F.col("value").isNull() | F.col("key").isNull()).count() == 0
    assert view.select("key").distinct().count() == view.count()
