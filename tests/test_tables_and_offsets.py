import os

from pyspark.sql import functions as F
from streamlens.plans import ages as A
from streamlens.plans import offsets as O
from streamlens.plans import publish as P
from streamlens.plans import tables as T
from streamlens.sources.json_codec import decode_person_json

from duck import assert_same, connect


def test_offsets_match_sql(spark, sf001, odd):
    for base in (sf001, odd):
        con = connect(base)
        assert_same(O.topic_resume(spark, base), con, O.TOPIC_RESUME_SQL)
        assert_same(O.consumer_lag(spark, base), con, O.CONSUMER_LAG_SQL)


def test_incremental_run_reads_only_unread_records(spark, sf001):
    incremental = O.ages_json_incremental(spark, sf001)
    resume = O.topic_resume(spark, sf001).where("group_id = 'ages-processor'").select("partition", "offset")
    assert sorted(incremental.select("partition", "offset").collect()) == sorted(resume.collect())
    full = A.ages_json_lenient(spark, sf001)
    assert incremental.exceptAll(full).count() == 0


def test_incremental_run_commits_after_writing(spark, sf001, tmp_path):
    offsets_table = str(tmp_path / "offsets")
    O.group_offsets(spark, sf001).write.parquet(offsets_table)
    out = str(tmp_path / "ages")
    n = O.run_ages_json_incremental(spark, os.path.join(sf001, "person_json_topic.parquet"), out, offsets_table)
    assert n == spark.read.parquet(out).count() > 0
    again = O.run_ages_json_incremental(spark, os.path.join(sf001, "person_json_topic.parquet"), out, offsets_table)
    assert again == 0


def test_roster_ages_match_sql(spark, sf001, odd):
    for base in (sf001, odd):
        assert_same(A.ages_from_roster(spark, base), connect(base), A.AGES_FROM_ROSTER_SQL)


def test_zone_ages_differ_only_for_early_births(spark, sf001):
    utc = A.ages_from_roster(spark, sf001).select("person_id", F.col("value").cast("int").alias("u"))
    ny = A.ages_in_zone(spark, sf001)
    roster = A.person_roster(spark, sf001).select("person_id", "birthDate")
    j = utc.join(ny, "person_id").join(roster, "person_id").where(~F.col("u").eqNullSafe(F.col("age")))
    early = F.pmod(F.unix_millis("birthDate"), F.lit(86_400_000)) < F.lit(5 * 3_600_000)
    assert j.where(~early).count() == 0


def test_latest_view_matches_sql_and_reruns(spark, sf001, tmp_path):
    assert_same(T.ages_latest_view(spark, sf001), connect(sf001), T.AGES_LATEST_VIEW_SQL)
    view = str(tmp_path / "view")
    topic = os.path.join(sf001, "age_topic.parquet")
    T.run_ages_latest_view(spark, topic, view)
    first = sorted(T.read_latest_view(spark, view).collect())
    T.run_ages_latest_view(spark, topic, view)
    assert sorted(T.read_latest_view(spark, view).collect()) == first == sorted(T.ages_latest_view(spark, sf001).collect())


def test_ingest_is_idempotent(spark, sf001, tmp_path):
    table, quarantine = str(tmp_path / "t"), str(tmp_path / "q")
    first = T.run_ingest_persons(spark, sf001, table, quarantine)
    second = T.run_ingest_persons(spark, sf001, table, quarantine)
    assert second == 0 and spark.read.parquet(table).count() == first
    valid = A.decoded_persons_json(spark, sf001).where("valid").count() + P.decoded_persons_avro(spark, sf001).where("valid").count()
    assert first == valid
    assert spark.read.parquet(quarantine).count() == A.json_quarantine(spark, sf001).count() + P.avro_quarantine(spark, sf001).count()


def test_published_synthetic_persons_decode(spark, sf0001):
    pub = P.publish_synthetic_persons(spark, sf0001)
    decoded = decode_person_json(pub.withColumn("value", F.col("value").cast("binary")))
    assert decoded.where(~F.col("valid")).count() == 0
    assert pub.count() == A.person_roster(spark, sf0001).count()
