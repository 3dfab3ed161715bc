"""Person histories, new persons and the daily report, against plain Python."""

import os
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone
from itertools import groupby

import pytest

from streamlens.operators.history import key_history
from streamlens.operators.latency import daily_report
from streamlens.plans import ages as A
from streamlens.plans import publish as P
from streamlens.plans import tables as T

START = datetime(2024, 3, 1, 23, 59, 50, tzinfo=timezone.utc)
FIELDS = ["firstName", "lastName", "birthDate", "city", "ipAddress"]


def at(seconds):
    return START + timedelta(seconds=seconds)


def test_history_of_invented_records(spark):
    # Key, second, offset and city.
    rows = [("a", 1, 0, "x"), ("a", 2, 1, "x"), ("a", 3, 2, "y"), ("a", 3, 3, None), ("a", 4, 4, None), ("a", 5, 5, "x"), ("b", 9, 6, None)]
    records = spark.createDataFrame([(k, at(t), o, c) for k, t, o, c in rows], "key string, timestamp timestamp, offset long, city string")
    got = key_history(records.repartition(3), ["city"], ["offset"]).selectExpr("key", "unix_seconds(valid_from)", "unix_seconds(valid_to)", "city")
    base = int(START.timestamp())
    found = {(k, f - base, t and t - base, c) for k, f, t, c in map(tuple, got.collect())}
    assert found == {("a", 1, 3, "x"), ("a", 3, 5, None), ("a", 5, None, "x"), ("b", 9, None, None)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_matches_a_walk_through_each_name(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    latest = {}
    for r in T.decoded_person_records(spark, base).where("valid").collect():
        name = " ".join("null" if n is None else n for n in (r.firstName, r.lastName))
        place = (r.topic, r.partition, r.offset)
        slot = latest.setdefault((name, r.timestamp), (place, None))
        if slot[1] is None or place > slot[0]:
            latest[name, r.timestamp] = (place, (r.birthDate, r.city, r.ipAddress))
    names = defaultdict(list)
    for (name, time), (_, values) in sorted(latest.items()):
        names[name].append((time, values))
    expected = []
    for name, states in names.items():
        versions = [(next(g)[0], values) for values, g in groupby(states, key=lambda s: s[1])]
        ends = [start for start, _ in versions[1:]] + [None]
        expected += [(name, start, end, *values) for (start, values), end in zip(versions, ends, strict=True)]
    assert Counter(map(tuple, T.person_history(spark, base).collect())) == Counter(expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_only_persons_not_on_the_topic_are_published(spark, data_root, folder):
    base = os.path.join(data_root, folder)

    def person(r):
        birth = r.birthDate.replace(microsecond=r.birthDate.microsecond // 1000 * 1000)
        return (r.firstName, r.lastName, birth, r.city, r.ipAddress)

    known = {person(r) for r in A.decode_person_json_job(spark, base).where("valid").collect()}
    expected = {}
    for r in sorted(A.person_roster(spark, base).where("birthDate IS NOT NULL").collect(), key=lambda r: r.person_id):
        if person(r) not in known:
            expected.setdefault(person(r), r.person_id)
    values = {r.person_id: r.value for r in P.publish_persons_json(spark, base).collect()}
    got = P.publish_new_persons(spark, base).collect()
    assert Counter(map(tuple, got)) == Counter((i, None, values[i]) for i in expected.values())


def test_publishing_again_adds_only_who_is_new(spark, tmp_path):
    # Invented persons: the second equals the first, the third has no birth date.
    rows = [(1, "Ada", None, at(0), None, "::1"), (2, "Ada", None, at(0), None, "::1"), (3, "Bo", "Li", None, "X", None), (4, "ada", None, at(0), None, "::1")]
    people = spark.createDataFrame(rows, "person_id long, firstName string, lastName string, birthDate timestamp, city string, ipAddress string")
    topic = str(tmp_path / "persons")
    assert P.run_publish_new_persons(spark, people.where("person_id < 4"), topic)
    assert not P.run_publish_new_persons(spark, people.where("person_id < 4"), topic)
    assert P.run_publish_new_persons(spark, people, topic)
    assert sorted(r.person_id for r in spark.read.schema("person_id long").parquet(topic).collect()) == [1, 4]


def test_daily_report_of_invented_records(spark):
    born = datetime(2000, 3, 2, tzinfo=timezone.utc)
    # Key, second and validity of each input; midnight is at second 10.
    inputs = [("a", 0, True), ("a", 20, True), ("b", 1, True), (None, 2, False), ("c", 12, True), ("d", 200_000, True)]
    received = spark.createDataFrame(
        [(0, i, k, int(at(t).timestamp() * 1000), at(t), born if v else None, v) for i, (k, t, v) in enumerate(inputs)],
        "partition int, offset long, key string, in_ms long, timestamp timestamp, birthDate timestamp, valid boolean",
    )
    # The birthday is on the second day.
    results = [("a", "23", 5), ("a", "23", 11), ("b", None, 11), (None, "1", 12), ("z", "1", 13), ("c", "24", 11), ("c", "x", 13), ("c", "24", 14)]
    outputs = spark.createDataFrame(
        [(0, i, k, v, int(at(t).timestamp() * 1000), at(t)) for i, (k, v, t) in enumerate(results)],
        "partition int, offset long, key string, value string, out_ms long, timestamp timestamp",
    )
    columns = ["day", "inputs", "invalid", "unanswered", "outputs", "misses", "wrong_ages"]
    got = daily_report(received, outputs)
    assert got.columns == columns
    assert sorted(map(tuple, got.collect())) == [
        (date(2024, 3, 1), 3, 1, 0, 1, 0, 0),
        (date(2024, 3, 2), 2, 0, 1, 7, 3, 2),
        (date(2024, 3, 4), 1, 0, 1, 0, 0, 0),
    ]
