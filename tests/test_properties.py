"""Property tests: codecs round-trip, jobs keep row counts, results ignore layout and session zone."""

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from streamlens.plans import ages as A
from streamlens.plans import latency as L
from streamlens.plans import windows as W
from streamlens.sources.json_codec import decode_person_json, person_json

SCHEMA_V1 = (
    '{"type": "record", "name": "Person", "fields": [{"name": "firstName", "type": "string"}, '
    '{"name": "lastName", "type": "string"}, {"name": "birthDate", "type": "long"}, '
    '{"name": "city", "type": "string"}, {"name": "ipAddress", "type": "string"}]}'
)

text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40)
millis = st.integers(min_value=-2_208_988_800_000, max_value=1_924_992_000_000)
person = st.tuples(text, text, millis, text, text)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _frame(spark, persons):
    rows = [(i, *p) for i, p in enumerate(persons)]
    df = spark.createDataFrame(rows, "id long, firstName string, lastName string, ms long, city string, ipAddress string")
    return df.withColumn("birthDate", F.timestamp_millis("ms")).drop("ms")


@SETTINGS
@given(st.lists(person, min_size=1, max_size=30))
def test_json_decode_undoes_encode(spark, persons):
    df = _frame(spark, persons)
    encoded = df.select("id", person_json().cast("binary").alias("value"))
    back = (
        decode_person_json(encoded, keep=["id"])
        .select("id", "valid", "firstName", "lastName", F.unix_millis("birthDate").alias("ms"), "city", "ipAddress")
        .orderBy("id")
        .collect()
    )
    assert all(r.valid for r in back)
    assert [tuple(r)[2:] for r in back] == [p for p in persons]


def test_results_ignore_session_zone(spark, sf001):
    jobs = [A.ages_json_lenient, A.ages_from_roster, W.window_counts, W.window_counts_hourly, L.latency_hourly_summary]
    before = [sorted(j(spark, sf001).collect()) for j in jobs]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        after = [sorted(j(spark, sf001).collect()) for j in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after


def test_latency_gives_one_row_per_output(spark, data_root):
    base = os.path.join(data_root, "odd")
    assert L.processor_latency(spark, base).count() == L.age_outputs(spark, base).count()


def test_scan_jobs_ignore_slice_count(spark, sf001):
    jobs = [W.window_changelog, W.late_ticks, L.processor_latency]
    old = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "8"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([sorted(j(spark, sf001).collect()) for j in jobs])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[1]
