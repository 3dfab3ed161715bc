import bisect
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from streamlens.operators.latency import match_outputs
from streamlens.plans import latency as L


def _brute(outputs, inputs):
    times = defaultdict(list)
    for k, ms in inputs:
        if k is not None:
            times[k].append(ms)
    for k in times:
        times[k].sort()
    res = {}
    for pos, k, out_ms in outputs:
        ts = times.get(k, []) if k is not None else []
        i = bisect.bisect_right(ts, out_ms)
        res[pos] = ts[i - 1] if i else None
    return res


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_processor_latency_matches_brute_force(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    inputs = [(r.key, r.in_ms) for r in L.person_inputs(spark, base).select("key", "in_ms").collect()]
    outputs = [((r.partition, r.offset), r.key, r.out_ms) for r in L.age_outputs(spark, base).collect()]
    expected = _brute(outputs, inputs)
    got = {(r.partition, r.offset): r for r in L.processor_latency(spark, base).collect()}
    assert len(got) == len(outputs)
    for pos, in_ms in expected.items():
        r = got[pos]
        assert r.in_ms == in_ms
        assert r.matched == (in_ms is not None)
        if in_ms is not None:
            assert r.latency_ms == r.out_ms - in_ms


def test_latency_cases(spark):
    inputs = [("a", 1000), ("c", 1000), ("c", 2000), ("d", 1000), ("e", 1000), ("f", 1000), ("f", 3000), ("g", 2000), (None, 1000)]
    outputs = [("a", 1040, 40), ("b", 5, None), ("c", 2050, 50), ("d", 1010, 10), ("d", 1020, 20), ("e", 1000, 0),
               ("f", 1500, 500), ("g", 1500, None), (None, 1500, None)]
    ins = spark.createDataFrame([(k, t, 0, i) for i, (k, t) in enumerate(inputs)], "key string, in_ms long, partition int, offset long")
    outs = spark.createDataFrame([(i, k, t) for i, (k, t, _) in enumerate(outputs)], "offset long, key string, out_ms long")
    got = {r.offset: r.latency_ms for r in match_outputs(outs, ins).collect()}
    assert got == {i: lat for i, (_, _, lat) in enumerate(outputs)}


def test_report_lines(spark, sf001):
    report = L.latency_report(spark, sf001)
    lat = L.processor_latency(spark, sf001)
    joined = report.join(lat, ["partition", "offset"])
    bad = joined.where(
        F.when(F.col("matched"), F.col("message") != F.concat(F.lit("Latency: "), F.col("latency_ms").cast("string")))
        .otherwise(~F.col("message").startswith("Key '"))
    )
    assert bad.count() == 0 and report.count() == lat.count()


def test_unanswered_matches_brute_force(spark, sf001):
    inputs = L.person_inputs(spark, sf001).select("partition", "offset", "key", "in_ms").collect()
    last_out = defaultdict(lambda: None)
    for r in L.age_outputs(spark, sf001).collect():
        if r.key is not None and (last_out[r.key] is None or r.out_ms > last_out[r.key]):
            last_out[r.key] = r.out_ms
    expected = {(r.partition, r.offset) for r in inputs if last_out[r.key] is None or last_out[r.key] < r.in_ms}
    got = {(r.partition, r.offset) for r in L.unanswered_inputs(spark, sf001).collect()}
    assert got == expected


def test_summary_and_quantiles(spark, sf001):
    lat = L.processor_latency(spark, sf001).collect()
    by_hour = defaultdict(list)
    for r in lat:
        by_hour[r.out_ms // 3_600_000].append(r)
    rows = L.latency_hourly_summary(spark, sf001).select(
        (F.unix_millis("hour") / 3_600_000).cast("long").alias("h"), "outputs", "matched", "misses", "min_ms", "max_ms"
    ).collect()
    summary = {r.h: r for r in rows}
    assert set(summary) == set(by_hour)
    for h, rs in by_hour.items():
        m = [r.latency_ms for r in rs if r.matched]
        s = summary[h]
        assert (s.outputs, s.matched, s.misses) == (len(rs), len(m), len(rs) - len(m))
        assert (s.min_ms, s.max_ms) == ((min(m), max(m)) if m else (None, None))
    qs = L.latency_quantiles_approx(spark, sf001).select(
        (F.unix_millis("hour") / 3_600_000).cast("long").alias("h"), "matched", "p50", "p90", "p99"
    ).collect()
    for q in qs:
        values = sorted(r.latency_ms for r in by_hour[q.h] if r.matched)
        n = len(values)
        assert q.matched == n
        for frac, v in ((0.5, q.p50), (0.9, q.p90), (0.99, q.p99)):
            tol = max(1, 0.01 * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and any(abs(p - frac * n) <= tol for p in positions)


def test_names_per_day_top_and_latest(spark, sf001):
    inputs = L.person_inputs(spark, sf001).collect()
    per_day = defaultdict(set)
    counts = defaultdict(int)
    for r in inputs:
        per_day[r.timestamp.date()].add(r.key)
        counts[r.key] += 1
    for r in L.distinct_names_approx(spark, sf001).collect():
        exact = len(per_day[r.day])
        assert abs(r.distinct_names - exact) <= 0.02 * exact
    top = L.top_input_names(spark, sf001).collect()
    expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:20]
    assert [(r.rank, r.key, r.records) for r in top] == [(i + 1, k, c) for i, (k, c) in enumerate(expected)]
    assert abs(top[0].share - expected[0][1] / len(inputs)) < 1e-12
    latest = {r.key: r for r in L.latest_input_per_name(spark, sf001).collect()}
    assert len(latest) == len(counts)
    for key, r in list(latest.items())[:500]:
        assert r.records == counts[key]


def test_age_audit_agrees_with_recomputation(spark, sf001):
    audit = L.age_output_audit(spark, sf001)
    lat = L.processor_latency(spark, sf001)
    matched_with_value = lat.join(L.age_outputs(spark, sf001).select("partition", "offset", "value"), ["partition", "offset"]).where(
        "matched AND value IS NOT NULL"
    )
    assert audit.count() == matched_with_value.count()
    assert audit.where("agrees").count() > 0.9 * audit.count()
