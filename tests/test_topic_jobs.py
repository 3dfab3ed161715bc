"""Jobs that build on each other through topics and stored views, on small invented records."""

import os
from datetime import date, datetime, timedelta, timezone

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from duck import assert_same, connect
from streamlens.plans import offsets as O
from streamlens.plans import refresh as R
from streamlens.plans import tables as T
from streamlens.plans import windows as W
from streamlens.sources import topics
from streamlens.sources.json_codec import person_json

START = datetime(2024, 3, 1, tzinfo=timezone.utc)


def records(spark, rows):
    """Records of (key, value, seconds)."""
    rows = [(k and k.encode(), v and v.encode(), START + timedelta(seconds=t)) for k, v, t in rows]
    return spark.createDataFrame(rows, "key binary, value binary, timestamp timestamp")


def content(spark, path):
    read = topics.read_topic(spark, path).collect()
    return sorted((r.partition, r.offset, r.key and r.key.decode(), r.value and r.value.decode()) for r in read)


def view_of(spark, path):
    return {r.key: r.value for r in T.read_latest_view(spark, path).collect()}


def test_later_records_of_a_key_win_in_the_view(spark, tmp_path):
    topic, view = str(tmp_path / "ages"), str(tmp_path / "view")
    for value in ("30", "31"):
        topics.append_topic(records(spark, [("a", value, 5), ("b", value, 1), (None, "x", 1)]).repartition(3), topic)
        T.run_ages_latest_view(spark, topic, view)
        assert view_of(spark, view) == {"a": value, "b": value}
    topics.append_topic(records(spark, [("a", "1", 1), ("a", "3", 3), ("a", "2", 2), ("b", None, 9)]).repartition(3), topic)
    T.run_ages_latest_view(spark, topic, view)
    assert view_of(spark, view) == {"a": "3"}
    found = content(spark, topic)
    assert len({(p, o) for p, o, *_ in found}) == len(found) == 10
    assert [v for *_, k, v in found if k == "a"] == ["30", "31", "1", "2", "3"]
    assert len({p for p, _, k, _ in found if k == "a"}) == 1
    # Offsets have no gaps, and the ends are known without reading records.
    ends = {r.partition: r.next_offset for r in topics.partition_ends(spark, topic).collect()}
    assert ends == {p: sum(q == p for q, *_ in found) for p in {p for p, *_ in found}}


def test_a_run_that_stops_before_its_commit_leaves_nothing(spark, tmp_path, monkeypatch):
    source, target = str(tmp_path / "in"), str(tmp_path / "out")
    topics.append_topic(records(spark, [(f"k{i % 7}", str(i), i) for i in range(40)]), source)

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(O, "commit_records", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            O.run_topic_by_key(spark, source, target)
    assert topics.group_positions(spark, target) is None
    assert O.run_topic_by_key(spark, source, target, most=3)
    assert O.run_topic_by_key(spark, source, target, dry_run=True)
    assert O.run_topic_by_key(spark, source, target) and not O.run_topic_by_key(spark, source, target)
    assert sorted(v for *_, v in content(spark, target)) == sorted(str(i) for i in range(40))


def test_of_two_appends_at_once_one_fails(spark, tmp_path):
    topic = str(tmp_path / "t")
    one, two = (topics.stage_records(records(spark, [("a", v, 1)]), topic) for v in "12")
    topics.commit_records(spark, topic, *one)
    with pytest.raises(Py4JJavaError, match="exists"):
        topics.commit_records(spark, topic, *two)
    assert [v for *_, v in content(spark, topic)] == ["1"]


def test_chain_from_roster_to_latency(spark, sf0001):
    got = O.publish_to_latency_chain(spark, sf0001).collect()
    roster = spark.read.parquet(os.path.join(sf0001, "person_roster.parquet"))
    assert len(got) == roster.count()
    assert sum(r.key is None for r in got) == roster.where("birthDate IS NULL").count()
    for r in got:
        assert (r.matched, r.latency_ms, r.value is None) == ((False, None, True) if r.key is None else (True, 0, False))


def test_topic_by_key_keeps_every_record_in_order(spark, odd):
    got = O.ages_topic_by_key(spark, odd, first_run=200)
    source = spark.read.parquet(os.path.join(odd, "age_topic.parquet"))
    same = ["source_partition", "source_offset", "key", "value", "timestamp"]
    want = source.withColumnsRenamed({"partition": "source_partition", "offset": "source_offset"}).select(*same)
    assert sorted(map(str, got.select(*same).collect())) == sorted(map(str, want.collect()))
    seen, place = set(), {}
    for r in sorted(got.collect(), key=lambda r: (r.source_partition, r.source_offset)):
        assert (r.partition, r.offset) not in seen
        seen.add((r.partition, r.offset))
        if r.key is not None:
            key = bytes(r.key), r.source_partition
            assert place.get(key, (r.partition, -1)) < (r.partition, r.offset) and place.get(key, (r.partition,))[0] == r.partition
            place[key] = r.partition, r.offset


def test_view_over_three_runs_equals_one_pass(spark, sf0001, odd):
    for base in (sf0001, odd):
        assert_same(T.latest_view_rerun(spark, base, first_run=50), connect(base), T.AGES_LATEST_VIEW_SQL)


def test_avro_run_reads_what_its_group_has_not(spark, sf0001):
    from streamlens.plans.publish import ages_avro

    got = O.ages_avro_incremental(spark, sf0001).collect()
    commits = {}
    for c in sorted(O.group_offsets(spark, sf0001).where("group_id = 'ages-avro-processor'").collect(), key=lambda c: (c.committed_at, c.next_offset)):
        commits[c.partition] = c.next_offset
    want = [r for r in ages_avro(spark, sf0001).select("partition", "offset", "key", "value", "timestamp").collect() if r.offset >= commits.get(r.partition, 0)]
    assert got and sorted(map(str, got)) == sorted(map(str, want))


def test_grace_periods_follow_arrival_over_all_partitions(spark, sf0001, odd):
    # Partition 1's record of second 0 arrives after partition 0 has reached second 35; by its own partition it is in time.
    rows = [(0, 0, 0), (0, 1, 35), (1, 0, 0), (1, 1, 36), (0, 2, 300)]
    times = [(p, o, START + timedelta(seconds=s)) for p, o, s in rows]
    topic = spark.createDataFrame(times, "partition int, offset long, timestamp timestamp")
    arrived = [(0, 0, 1), (0, 1, 2), (1, 0, 3), (1, 1, 4), (1, 1, 4), (0, 2, 5), (7, 7, 0)]
    arrivals = spark.createDataFrame([(p, o, START + timedelta(days=1, seconds=s)) for p, o, s in arrived], "partition int, offset long, arrived_at timestamp")
    lost = {r.grace_seconds: (r.dropped, r.windows_short) for r in W.W.grace_losses(topic, arrivals, [0, 10, 25, 26]).collect()}
    assert lost == {0: (1, 1), 10: (1, 1), 25: (1, 1), 26: (0, 0)}
    counts = W.W.final_window_counts(topic, arrivals).collect()
    first = int(START.timestamp() * 1000)
    assert {r.window_start_ms - first: r.records for r in counts} == {0: 1, 30_000: 2}
    assert [tuple(r) for r in W.W.grace_losses(topic.limit(0), arrivals, [0, 10]).collect()] == [(0, 0, 0), (10, 0, 0)]
    for base in (sf0001, odd):
        con = connect(base)
        con.execute(f"CREATE VIEW event_arrivals AS SELECT * FROM '{base}/event_arrivals.parquet'")
        assert_same(W.grace_period_losses(spark, base), con, W.GRACE_PERIOD_LOSSES_SQL)
        assert_same(W.window_counts_final_only(spark, base), con, W.WINDOW_COUNTS_FINAL_ONLY_SQL)


def test_refresh_corrects_ages_once(spark, tmp_path):
    persons, ages, store = (str(tmp_path / n) for n in ("persons", "ages", "store"))
    # Invented people: born on a birthday to come, on leap day, with a wrong age, without one, and with a deleted one.
    born = {"May Day": date(1990, 5, 1), "Leap Day": date(2000, 2, 29), "Wrong Age": date(1980, 1, 1), "No Age": date(1970, 1, 1), "Gone Age": date(1960, 1, 1)}
    people = [(*name.split(), datetime(d.year, d.month, d.day, tzinfo=timezone.utc), None, None) for name, d in born.items()]
    table = spark.createDataFrame(people, "firstName string, lastName string, birthDate timestamp, city string, ipAddress string")
    topics.append_topic(topics.to_records(table, None, person_json()), persons)
    topics.append_topic(records(spark, [("May Day", "33", 1), ("Leap Day", "24", 1), ("Wrong Age", "1", 1), ("Gone Age", "64", 1), ("Else", "5", 1)]), ages)
    topics.append_topic(records(spark, [("Gone Age", None, 2)]), ages)

    def run(day):
        return sorted(tuple(r) for r in R.run_refresh(spark, persons, ages, store, day).collect())

    assert run(date(2024, 4, 1)) == [("Gone Age", None, "64"), ("No Age", None, "54"), ("Wrong Age", "1", "44")]
    assert run(date(2024, 4, 1)) == []
    assert view_of(spark, store + "/view") == {"May Day": "33", "Leap Day": "24", "Wrong Age": "44", "No Age": "54", "Gone Age": "64", "Else": "5"}
    topics.append_topic(records(spark, [("No Age", "7", 9)]), ages)
    assert run(date(2024, 5, 1)) == [("May Day", "33", "34"), ("No Age", "7", "54")]
    assert run(date(2025, 2, 28)) == [("Gone Age", "64", "65"), ("No Age", "54", "55"), ("Wrong Age", "44", "45")]
    assert run(date(2025, 3, 1)) == [("Leap Day", "24", "25")]
