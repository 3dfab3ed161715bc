"""Dates at the edge of what a TIMESTAMP holds, strict jobs, and topics written by the library."""

import pytest
from pyspark.sql import functions as F

from streamlens.functions import parse_birth_date
from streamlens.sources.json_codec import decode_person_json
from streamlens.sources.offsets import records_after_commits
from streamlens.sources.topics import append_topic, read_topic


@pytest.mark.parametrize(
    "text, ms",
    [
        ("1234567890123456", 1234567890123456),
        ("0000642772800000", 642772800000),
        ("9223372036854775", 9223372036854775),
        ("9223372036854776", None),
        ("99999999999999999999999", None),
        ("642772800000\n", None),
        ("1990-05-15T12:00:00.123456789012Z", 0),
        ("+10000-01-01T00:00:00.000+00:00", 253402300800000),
    ],
)
def test_birth_dates_have_no_digit_limit(spark, text, ms):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(F.unix_millis(parse_birth_date("t"))).first()[0]
    if ms is not None and text.startswith("1990"):
        ms = spark.sql("SELECT unix_millis(timestamp'1990-05-15T12:00:00.123Z')").first()[0]
    assert got == ms


def test_appended_records_have_positions(spark, tmp_path):
    topic = str(tmp_path / "greetings")
    for _ in range(2):
        append_topic(spark.range(5).select(F.lit(None).cast("binary").alias("key"), F.lit(b"x").alias("value")), topic)
    got = read_topic(spark, topic)
    assert got.where("topic = 'greetings' AND timestamp IS NOT NULL AND partition IS NOT NULL").count() == 10
    assert got.select("partition", "offset").distinct().count() == 10


@pytest.mark.parametrize(
    "text, reason",
    [
        ("[1]", "not_object"),
        (" null\n", "not_object"),
        ("true", "not_object"),
        ("[1] junk", "malformed"),
        ("true junk", "malformed"),
        ("1, 2", "malformed"),
        ("1]", "malformed"),
        ("1}", "malformed"),
        ("", "malformed"),
        ('{"birthDate":0} junk', None),
    ],
)
def test_text_after_a_value_is_ignored_for_objects_only(spark, text, reason):
    df = spark.createDataFrame([(text.encode(),)], "value binary")
    assert decode_person_json(df).first().reason == reason


def test_unread_records_are_found_by_the_scan(spark, tmp_path):
    rows = spark.range(100).selectExpr("'t' AS topic", "int(id % 4) AS partition", "id AS offset")
    rows.write.parquet(str(tmp_path / "topic"))
    records = spark.read.parquet(str(tmp_path / "topic"))
    commits = spark.createDataFrame(
        [(g, "t", p, n, None) for g in ("early", "late") for p, n in ((0, 40), (1, 98), (0, 60))],
        "group_id string, topic string, partition int, next_offset long, committed_at timestamp",
    )
    starts = {"late": "latest"}
    committed = [i for i in range(100) if i % 4 == 0 and i >= 60]
    for group, more in (("early", [i for i in range(100) if i % 4 > 1]), ("late", []), ("new", list(range(100)))):
        unread = records_after_commits(records, commits, group, "t", starts)
        want = more if group == "new" else committed + more
        assert sorted(r.offset for r in unread.collect()) == sorted(want)
    plan = records_after_commits(records, commits, "late", "t", starts)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(offset,60)" in plan
