import os
import tracemalloc

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from streamlens.plans import ages as A
from streamlens.plans import latency as L
from streamlens.plans import windows as W
from streamlens.schemas import ENVELOPE
from streamlens.streaming import ages as SA
from streamlens.streaming import latency as SL
from streamlens.streaming import windows as SW
from streamlens.streaming.runner import run_to_end


def _split_topic(spark, base, table, folder, parts=4, only=None):
    """Write a topic table as several files in arrival order (offset ranges per partition)."""
    from pyspark.sql import Window

    df = spark.read.schema(ENVELOPE).parquet(os.path.join(base, f"{table}.parquet"))
    df = df.withColumn("_part", F.ntile(parts).over(Window.partitionBy("partition").orderBy("offset")) - 1)
    bucket = F.col("_part")
    for i in range(parts) if only is None else only:
        df.where(bucket == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part{i}")
    return f"{folder}/part*"


def test_ages_stream_restart_is_exactly_once(spark, sf0001, tmp_path):
    folder = str(tmp_path / "topic")
    topic = _split_topic(spark, sf0001, "person_json_topic", folder, only=[0])
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    opts = {"maxFilesPerTrigger": "1"}
    # The first run sees part of the topic and stops; the rest arrives before the restart.
    q = SA.start_ages_json_stream(spark, topic, sink, ckpt, source_options=opts)
    run_to_end(q)
    partial = spark.read.parquet(sink).count()
    _split_topic(spark, sf0001, "person_json_topic", folder, only=[1, 2, 3])
    q = SA.start_ages_json_stream(spark, topic, sink, ckpt, source_options=opts)
    run_to_end(q)
    got = spark.read.parquet(sink).select("partition", "offset", "key", "value", "timestamp")
    expected = A.ages_json_lenient(spark, sf0001)
    assert 0 < partial < expected.count()
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def test_window_stream_revises_late_records(spark, sf0001, tmp_path):
    topic = _split_topic(spark, sf0001, "event_topic", str(tmp_path / "topic"))
    updates, ckpt = str(tmp_path / "updates"), str(tmp_path / "ckpt")
    table = str(tmp_path / "counts")
    q = SW.start_window_counts_stream(spark, topic, updates, ckpt, source_options={"maxFilesPerTrigger": "1"}, table=table)
    run_to_end(q)
    expected = W.window_counts(spark, sf0001)
    for got in (SW.current_counts(spark, updates), SW.read_counts_table(spark, table)):
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    # Applying the last batch's updates again leaves the table unchanged.
    last = spark.read.parquet(updates).agg(F.max("batch")).first()[0]
    before = sorted(SW.read_counts_table(spark, table).collect())
    SW.upsert_counts(spark, spark.read.parquet(f"{updates}/batch_id={last}"), table)
    assert sorted(SW.read_counts_table(spark, table).collect()) == before
    batches = spark.read.parquet(updates).select("batch").distinct().count()
    assert batches >= 2


def test_late_tick_revision_and_drop(spark, tmp_path):
    # Made-up ticks: second 58 arrives after 59 to 62, as the tick producer sends it.
    base_ms = 1704067200200
    def tick(s):
        return (str(s % 60).encode(), b"x", "events", 0, s, base_ms + 1000 * s)
    batches = [[tick(s) for s in list(range(50, 58)) + [59]], [tick(60)], [tick(61)], [tick(62), tick(58)], [tick(71)]]
    folder = str(tmp_path / "ticks")
    for i, rows in enumerate(batches):
        df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, ms long")
        df.select(*[c for c in ["key", "value", "topic", "partition", "offset"]], F.timestamp_millis("ms").alias("timestamp")).coalesce(1).write.parquet(f"{folder}/b{i}")
        os.utime(folder, None)
    updates, ckpt = str(tmp_path / "u"), str(tmp_path / "c")
    q = SW.start_window_counts_stream(spark, f"{folder}/b*", updates, ckpt, source_options={"maxFilesPerTrigger": "1"})
    run_to_end(q)
    final = {int(r.key) % 100000 // 1000: int(r.value) for r in SW.current_counts(spark, updates).collect()}
    assert final[1704067250000 % 100000 // 1000] == 10


def test_latency_stream_equals_batch(spark, sf0001, tmp_path):
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    q = SL.start_latency_stream(
        spark,
        os.path.join(sf0001, "person_json_topic.parquet"),
        os.path.join(sf0001, "age_topic.parquet"),
        sink,
        ckpt,
    )
    run_to_end(q)
    cols = ["partition", "offset", "key", "out_ms", "in_ms", "latency_ms", "matched"]
    got = spark.read.parquet(sink).select(*cols)
    expected = L.processor_latency(spark, sf0001)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def test_latency_state_carries_across_batches_and_restarts(spark, tmp_path):
    # Made-up records: inputs for "a" and "b" arrive first, their outputs in later files.
    def person(first, offset, ms):
        value = ('{"firstName":"%s","lastName":"X","birthDate":"1990-01-01"}' % first).encode()
        return (None, value, "persons", 0, offset, ms)

    def age(name, offset, ms):
        return (name.encode(), b"34", "ages", 0, offset, ms)

    schema = "key binary, value binary, topic string, partition int, offset long, ms long"

    def write(rows, path):
        df = spark.createDataFrame(rows, schema)
        df.select("key", "value", "topic", "partition", "offset", F.timestamp_millis("ms").alias("timestamp")).coalesce(1).write.parquet(path)

    persons, ages = str(tmp_path / "persons"), str(tmp_path / "ages")
    write([person("a", 0, 1000), person("b", 1, 2000)], f"{persons}/p0")
    write([age("c X", 0, 500)], f"{ages}/a0")
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    run_to_end(SL.start_latency_stream(spark, f"{persons}/p*", f"{ages}/a*", sink, ckpt))
    write([age("a X", 1, 1500), age("b X", 2, 2600), age("b X", 3, 1900)], f"{ages}/a1")
    run_to_end(SL.start_latency_stream(spark, f"{persons}/p*", f"{ages}/a*", sink, ckpt))
    got = {r.offset: r.latency_ms for r in spark.read.parquet(sink).collect()}
    assert got == {0: None, 1: 500, 2: 600, 3: None}


def test_window_stream_restart_keeps_result(spark, sf0001, tmp_path):
    folder = str(tmp_path / "topic")
    topic = _split_topic(spark, sf0001, "event_topic", folder, only=[0])
    updates, ckpt, table = str(tmp_path / "u"), str(tmp_path / "c"), str(tmp_path / "t")
    run_to_end(SW.start_window_counts_stream(spark, topic, updates, ckpt, table=table))
    _split_topic(spark, sf0001, "event_topic", folder, only=[1, 2, 3])
    run_to_end(SW.start_window_counts_stream(spark, topic, updates, ckpt, table=table))
    expected = W.window_counts(spark, sf0001)
    for got in (SW.current_counts(spark, updates), SW.read_counts_table(spark, table)):
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_latency_groups_keep_rows_compact():
    class Names(dict):
        getValue = dict.get
        updateValue = dict.__setitem__

    n, chunk = 400_000, 10_000
    group = SL.LatestInputs()
    group.last = Names({("name 7",): (5,)})

    def frames():
        for lo in range(0, n, chunk):
            i = np.arange(lo, lo + chunk)
            names = [f"name {k}" for k in i // 2 % 1000]
            yield pd.DataFrame({"key": names, "ms": i + 10, "side": (i % 2).astype("int32"), "partition": 0, "offset": i})

    tracemalloc.start()
    try:
        matched = sum(int((out["latency_ms"] == 1).sum()) for out in group.handleInputRows((0,), frames(), None))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert matched == n // 2 and group.last[("name 7",)] == (n - 2000 + 14 + 10,)
    assert peak < 120 * n
