"""Jobs that write to topics and side tables, and the command-line entry point."""

import os

from pyspark.sql import functions as F

from streamlens.__main__ import main
from streamlens.plans import ages as A
from streamlens.plans import publish as P
from streamlens.plans import windows as W
from streamlens.schemas import ENVELOPE
from streamlens.sources.json_codec import decode_person_json


def _topic(base, name):
    return os.path.join(base, f"{name}.parquet")


def _records(spark, path):
    return spark.read.schema(ENVELOPE).parquet(path)


def test_ages_json_writer_and_cli(spark, sf0001, tmp_path):
    out, q = str(tmp_path / "ages"), str(tmp_path / "q")
    main(["ages-json", "--input", _topic(sf0001, "person_json_topic"), "--output", out, "--quarantine", q, "--as-of", "2025-02-28"])
    written = _records(spark, out).select(
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"), "timestamp"
    )
    expected = A.ages_json_lenient(spark, sf0001).select("key", "value", "timestamp")
    assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0
    assert spark.read.parquet(q).count() == A.json_quarantine(spark, sf0001).count()


def test_ages_avro_writer(spark, sf0001, tmp_path):
    out, q = str(tmp_path / "ages"), str(tmp_path / "q")
    P.run_ages_avro(spark, _topic(sf0001, "person_avro_topic"), P.schema_registry(spark, sf0001), out, q)
    assert _records(spark, out).count() == P.ages_avro(spark, sf0001).count()
    assert spark.read.parquet(q).count() == P.avro_quarantine(spark, sf0001).count()


def test_mirror_writers(spark, sf0001, tmp_path):
    registry = P.schema_registry(spark, sf0001)
    P.run_avro_to_json_mirror(spark, _topic(sf0001, "person_avro_topic"), registry, str(tmp_path / "j"), str(tmp_path / "qj"))
    mirrored = _records(spark, str(tmp_path / "j"))
    assert mirrored.count() == P.avro_to_json_mirror(spark, sf0001).count()
    assert decode_person_json(mirrored).where(~F.col("valid")).count() == 0
    P.run_json_to_avro_mirror(spark, _topic(sf0001, "person_json_topic"), registry, str(tmp_path / "a"), str(tmp_path / "qa"))
    assert _records(spark, str(tmp_path / "a")).count() == P.json_to_avro_mirror(spark, sf0001).count()
    total = A.persons_json_topic(spark, sf0001).count()
    assert _records(spark, str(tmp_path / "a")).count() + spark.read.parquet(str(tmp_path / "qa")).count() == total


def test_window_counts_writer(spark, sf0001, tmp_path):
    out = str(tmp_path / "counts")
    W.run_window_counts(spark, _topic(sf0001, "event_topic"), out)
    got = _records(spark, out).select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
    assert sorted(got.collect()) == sorted(W.window_counts(spark, sf0001).collect())


def test_publish_writers(spark, sf0001, tmp_path):
    roster = A.person_roster(spark, sf0001)
    P.run_publish_persons(spark, roster, str(tmp_path / "json"))
    assert _records(spark, str(tmp_path / "json")).where(F.col("key").isNull()).count() == roster.count()
    P.run_publish_persons(spark, roster, str(tmp_path / "avro"), "avro", P.schema_registry(spark, sf0001), 1, str(tmp_path / "q"))
    assert _records(spark, str(tmp_path / "avro")).count() + spark.read.parquet(str(tmp_path / "q")).count() == roster.count()
    ev = spark.read.parquet(os.path.join(sf0001, "events.parquet")).select(F.col("ts").cast("timestamp").alias("t"))
    P.run_publish_ticks(ev, "t", str(tmp_path / "ticks"))
    ticks = _records(spark, str(tmp_path / "ticks"))
    assert ticks.count() == ev.count()
    assert ticks.where(F.col("value").isNotNull() & ~F.col("value").cast("string").endswith(",on time")).count() == 0


def test_command_line_jobs(spark, sf0001, tmp_path):
    roster = str(tmp_path / "roster")
    A.person_roster(spark, sf0001).write.parquet(roster)
    main([
        "ages-avro", "--input", _topic(sf0001, "person_avro_topic"), "--registry", _topic(sf0001, "schema_registry"),
        "--output", str(tmp_path / "ages"), "--quarantine", str(tmp_path / "q"), "--on-error", "null", "--as-of", "2025-02-28",
    ])
    assert _records(spark, str(tmp_path / "ages")).count() == P.ages_avro(spark, sf0001).count()
    main([
        "window-counts-stream", "--input", _topic(sf0001, "event_topic"), "--output", str(tmp_path / "updates"),
        "--checkpoint", str(tmp_path / "chk"),
    ])
    from streamlens.streaming.windows import current_counts

    assert sorted(current_counts(spark, str(tmp_path / "updates")).collect()) == sorted(W.window_counts(spark, sf0001).collect())
    main([
        "latency-stream", "--input-topic", _topic(sf0001, "person_json_topic"), "--output-topic", _topic(sf0001, "age_topic"),
        "--sink", str(tmp_path / "lat"), "--checkpoint", str(tmp_path / "chk"),
    ])
    assert spark.read.parquet(str(tmp_path / "lat")).count() == spark.read.parquet(_topic(sf0001, "age_topic")).count()
    main(["publish-persons", "--source", roster, "--topic", str(tmp_path / "pub")])
    assert _records(spark, str(tmp_path / "pub")).count() == A.person_roster(spark, sf0001).count()
