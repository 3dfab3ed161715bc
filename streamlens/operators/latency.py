"""Processing latency of a keyed pipeline, from its input and output records.

The monitor keeps, per key, the time of the last input seen and reports each
output record's time minus that input's time, or a miss when no input with
that key came first. Here that is an as-of lookup in event time: each output
is matched to the latest input of the same key with ``in_ms <= out_ms``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.functions import age_years, decimal_int, floor_div, local_date
from streamlens.operators.asof import latest_at_or_before
from streamlens.sources.tables import shared_dir

HOUR_MS = 3_600_000


def match_outputs(
    outputs: DataFrame, inputs: DataFrame, with_birth: bool = False, tiebreak: tuple[str, ...] = ("partition", "offset")
) -> DataFrame:
    """Match each output (key, out_ms) to the latest input (key, in_ms, partition, offset).

    Returns the output columns plus ``in_ms``, ``latency_ms`` and ``matched``,
    and with ``with_birth`` the matched input's ``in_birth``. ``tiebreak``
    names output columns that identify an output record (see
    :func:`streamlens.operators.asof.latest_at_or_before`).
    """
    payload = [("partition", F.col("partition")), ("offset", F.col("offset"))]
    if with_birth:
        payload.append(("birthDate", F.col("birthDate")))
    res = latest_at_or_before(
        outputs,
        inputs,
        out_key=F.col("key"),
        out_time=F.col("out_ms"),
        in_key=F.col("key"),
        in_time=F.col("in_ms"),
        payload=payload,
        tiebreak=[c for c in tiebreak if c in outputs.columns],
    )
    res = (
        res.withColumn("in_ms", F.col("match.ms"))
        .withColumn("latency_ms", F.col("out_ms") - F.col("in_ms"))
        .withColumn("matched", F.col("in_ms").isNotNull())
    )
    if with_birth:
        res = res.withColumn("in_birth", F.col("match.birthDate"))
    return res.drop("match")


def report_lines(latency: DataFrame) -> DataFrame:
    """The monitor's text line per output record."""
    message = F.when(
        F.col("matched"), F.concat(F.lit("Latency: "), F.col("latency_ms").cast("string"))
    ).otherwise(F.concat(F.lit("Key '"), F.coalesce(F.col("key"), F.lit("null")), F.lit("' not found in timestamp map")))
    return latency.select("partition", "offset", message.alias("message"))


def unanswered(inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Inputs that no output of the same key follows (``out_ms >= in_ms``).

    The latest output time per key is a map-side-combined aggregate; inputs
    are compared with it through an equi-join on the key.
    """
    last_out = outputs.where(F.col("key").isNotNull()).groupBy("key").agg(F.max("out_ms").alias("_last_out"))
    joined = inputs.join(last_out, "key", "left")
    return joined.where(F.col("_last_out").isNull() | (F.col("_last_out") < F.col("in_ms"))).select(
        "partition", "offset", "key", "in_ms"
    )


def with_hour(df: DataFrame, ms: str = "out_ms") -> DataFrame:
    return df.withColumn("hour", F.timestamp_millis(floor_div(F.col(ms), HOUR_MS) * F.lit(HOUR_MS)))


def hourly_summary(latency: DataFrame) -> DataFrame:
    """Per UTC hour of the output time: outputs, matched, misses, min/mean/max latency."""
    lat = F.when(F.col("matched"), F.col("latency_ms"))
    agg = with_hour(latency).groupBy("hour").agg(
        F.count(F.lit(1)).alias("outputs"),
        F.count(lat).alias("matched"),
        F.min(lat).alias("min_ms"),
        F.avg(lat).alias("avg_ms"),
        F.max(lat).alias("max_ms"),
    )
    return agg.select(
        "hour", "outputs", "matched", (F.col("outputs") - F.col("matched")).alias("misses"), "min_ms", "avg_ms", "max_ms"
    )


def hourly_quantiles(latency: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of matched latencies per UTC hour.

    ``percentile_approx`` keeps a bounded sketch per group, so an hour with
    many records costs no more memory than a small one; with the default
    accuracy the rank error is at most n/10000.
    """
    matched = with_hour(latency.where(F.col("matched")))
    agg = matched.groupBy("hour").agg(
        F.count(F.lit(1)).alias("matched"),
        F.percentile_approx("latency_ms", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return agg.select(
        "hour",
        "matched",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def audit_ages(latency: DataFrame, zone: str = "UTC") -> DataFrame:
    """Compare each matched output's age text with the age recomputed from its input.

    The age is recomputed as of the output's calendar date in ``zone``.
    ``latency`` must come from :func:`match_outputs` with ``with_birth=True``
    and carry the output ``value`` text and ``timestamp``.
    """
    rows = latency.where(F.col("matched") & F.col("value").isNotNull())
    reported, expected = _ages(zone)
    return rows.select(
        "partition",
        "offset",
        "key",
        reported.alias("reported_age"),
        expected.alias("expected_age"),
        F.coalesce(reported == expected, F.lit(False)).alias("agrees"),
    )


def _ages(zone: str) -> tuple[Column, Column]:
    """The reported and the recomputed age of a matched output."""
    return decimal_int(F.col("value")), age_years(F.col("in_birth"), local_date(F.col("timestamp"), zone), zone)


def daily_report(received: DataFrame, outputs: DataFrame, zone: str = "UTC") -> DataFrame:
    """Per calendar day in ``zone`` of the records' own times: what came in, what went out, and what is wrong with it.

    ``received`` holds every input (``partition, offset, key, in_ms, timestamp, birthDate,
    valid``), ``outputs`` every output (``partition, offset, key, value, out_ms, timestamp``).
    Returns ``day, inputs, invalid, unanswered, outputs, misses, wrong_ages``: inputs that
    can't be read or that no output follows, and outputs that no input precedes or whose age
    is not the input's. Days without records give no row.
    """
    valid = received.where("valid")
    reported, expected = _ages(zone)
    right = F.coalesce(reported == expected, F.lit(False))
    count = {
        "inputs": F.lit(True),
        "invalid": ~F.col("valid"),
        "unanswered": F.lit(True),
        "outputs": F.lit(True),
        "misses": ~F.col("matched"),
        "wrong_ages": F.col("matched") & F.col("value").isNotNull() & ~right,
    }

    def daily(df: DataFrame, *names: str) -> DataFrame:
        day = local_date("timestamp", zone).alias("day")
        return df.groupBy(day).agg(*[F.count_if(count[n]).alias(n) for n in names])

    late = unanswered(valid, outputs).withColumn("timestamp", F.timestamp_millis("in_ms"))
    matched = match_outputs(outputs, valid, with_birth=True)
    parts = [daily(received, "inputs", "invalid"), daily(late, "unanswered"), daily(matched, "outputs", "misses", "wrong_ages")]
    days = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return days.groupBy("day").agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in count])


def latest_per_key(inputs: DataFrame) -> DataFrame:
    """Per key: time, partition and offset of the latest input, and the input count.

    Latest is the greatest (in_ms, partition, offset). Both aggregates are
    combinable, so a key with many records is reduced on the map side.
    """
    agg = inputs.groupBy("key").agg(
        F.max(F.struct("in_ms", "partition", "offset")).alias("_last"),
        F.count(F.lit(1)).alias("records"),
    )
    return agg.select(
        "key",
        F.col("_last.in_ms").alias("last_ms"),
        F.col("_last.partition").alias("partition"),
        F.col("_last.offset").alias("offset"),
        "records",
    )


def distinct_keys_per_day(inputs: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Per UTC day: exact record count and a HyperLogLog estimate of distinct keys.

    The estimate comes from a DataSketches HLL sketch per day; with
    ``lg_config_k=16`` the relative standard error is about 0.4 %, so the
    estimate stays well inside 2 % of the exact count. Sketches are small,
    fixed-size and mergeable, so each task builds partial sketches and only
    those are shuffled.
    """
    daily = inputs.withColumn("day", local_date(F.col("timestamp"), "UTC"))
    agg = daily.groupBy("day").agg(
        F.count(F.lit(1)).alias("records"),
        F.hll_sketch_agg("key", lg_config_k).alias("_sketch"),
    )
    return agg.select("day", "records", F.hll_sketch_estimate("_sketch").alias("distinct_names"))


def top_keys(inputs: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` keys with most records, ties by key bytes ascending, with their share.

    Counting is a combinable aggregate and the top ``n`` is taken with a
    distributed ordered limit; only ``n`` rows are ranked at the end. The
    per-key counts are checkpointed, so the inputs are read and decoded once
    for both the ranking and the total.
    """
    shared_dir(inputs.sparkSession)
    counts = inputs.groupBy("key").agg(F.count(F.lit(1)).alias("records")).checkpoint(eager=True)
    total = counts.agg(F.sum("records")).first()[0] or 0
    top = counts.orderBy(F.col("records").desc(), F.col("key").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("records").desc(), F.col("key").asc()))
    share = (F.col("records") / F.lit(total)).cast("double") if total else F.lit(None).cast("double")
    return top.select(rank.alias("rank"), "key", "records", share.alias("share"))


__all__ = [
    "audit_ages",
    "daily_report",
    "distinct_keys_per_day",
    "hourly_quantiles",
    "hourly_summary",
    "latest_per_key",
    "match_outputs",
    "report_lines",
    "top_keys",
    "unanswered",
]

