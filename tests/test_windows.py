import pytest
from pyspark.sql import functions as F

from streamlens.plans import records as R
from streamlens.plans import windows as W

from duck import assert_same, connect


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    import os

    return os.path.join(data_root, request.param)


@pytest.mark.parametrize(
    "job, sql",
    [
        (W.window_counts, W.WINDOW_COUNTS_SQL),
        (W.window_changelog, W.WINDOW_CHANGELOG_SQL),
        (W.window_counts_per_key, W.WINDOW_COUNTS_PER_KEY_SQL),
        (W.window_counts_hourly, W.WINDOW_COUNTS_HOURLY_SQL),
        (W.window_counts_distinct_records, W.WINDOW_COUNTS_DISTINCT_RECORDS_SQL),
        (W.late_ticks, W.LATE_TICKS_SQL),
        (W.tick_outages, W.TICK_OUTAGES_SQL),
        (R.retry_duplicates, R.RETRY_DUPLICATES_SQL),
        (R.topic_text, R.TOPIC_TEXT_SQL),
    ],
)
def test_job_matches_sql(spark, base, job, sql):
    assert_same(job(spark, base), connect(base), sql)


def test_window_counts_sum_to_records(spark, sf001):
    counts = W.window_counts(spark, sf001)
    total = counts.select(F.sum(F.col("value").cast("long"))).first()[0]
    assert total == W.events_topic(spark, sf001).count()


def test_final_only_never_exceeds_counts(spark, sf001):
    final = W.window_counts_final_only(spark, sf001).select("key", F.col("value").cast("long").alias("final"))
    full = W.window_counts(spark, sf001).select("key", F.col("value").cast("long").alias("records"))
    joined = final.join(full, "key", "left")
    assert joined.where(F.col("records").isNull() | (F.col("final") > F.col("records"))).count() == 0
    assert final.select("key").distinct().count() == final.count()
    assert final.count() > 0


def test_label_audit_flags_bad_rows(spark, odd):
    audit = W.event_label_audit(spark, odd)
    assert audit.count() == W.events_topic(spark, odd).count()
    bad = audit.where(~F.col("label_ok")).count()
    assert bad > 0
