import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from streamlens.operators.scan import position_in_group, running_aggregate


def _data(spark, n=6000, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        r = rnd.random()
        # One hot group holding about 40 % of all rows, plus null group keys.
        g = "hot" if r < 0.4 else (None if r < 0.45 else f"g{rnd.randint(0, 30)}")
        rows.append((g, rnd.randint(0, 300), i, rnd.choice([None, rnd.randint(-1000, 10**6)])))
    return spark.createDataFrame(rows, "g string, t int, id int, v long")


def _same(a, b):
    return sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_running_max_matches_window(spark):
    df = _data(spark)
    for inclusive in (True, False):
        frame = Window.partitionBy("g").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
        expected = df.withColumn("m", F.max("v").over(frame))
        got = running_aggregate(df, ["g"], ["t", "id"], "v", "m", "max", inclusive, slices=7)
        assert _same(got, expected)


def test_running_sum_matches_window(spark):
    df = _data(spark, seed=5)
    frame = Window.partitionBy("g").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, 0)
    expected = df.withColumn("s", F.sum("v").over(frame))
    got = running_aggregate(df, ["g"], ["t", "id"], "v", "s", "sum", True, slices=5)
    assert _same(got, expected)


def test_positions_match_row_number(spark):
    df = _data(spark, seed=7)
    expected = df.withColumn("p", F.row_number().over(Window.partitionBy("g").orderBy("t", "id")).cast("long"))
    for slices in (1, 4, 9):
        got = position_in_group(df, ["g"], ["t", "id"], "p", slices=slices)
        assert _same(got, expected)


def test_hot_copy_group_spreads_over_slices(spark):
    """Many copies of one output record (same key and time) land in several slices."""
    from streamlens.operators.asof import latest_at_or_before
    from streamlens.operators.scan import stable_slices

    # Made-up records: 3000 copies of one output plus a few inputs of the same key.
    outs = spark.createDataFrame([(i, "hot", 5000) for i in range(3000)], "offset long, key string, out_ms long")
    ins = spark.createDataFrame([("hot", 1000), ("hot", 4000), ("hot", 6000)], "key string, in_ms long")
    res = latest_at_or_before(
        outs, ins, F.col("key"), F.col("out_ms"), F.col("key"), F.col("in_ms"), tiebreak=["offset"], slices=6
    )
    assert res.where(F.col("match.ms") == 4000).count() == 3000
    tagged = outs.withColumn("side", F.lit(1))
    sliced = stable_slices(tagged, [F.col("key"), F.col("out_ms"), F.col("side"), F.col("offset")], 6)
    assert sliced.select("_scan_slice").distinct().count() >= 4


def test_scan_needs_no_catalog(spark, monkeypatch):
    from pyspark.errors import AnalysisException
    from pyspark.sql.readwriter import DataFrameWriter

    def refuse(self, *args, **kwargs):
        raise AnalysisException("catalog is read-only")

    monkeypatch.setattr(DataFrameWriter, "saveAsTable", refuse)
    df = _data(spark, n=2000, seed=11)
    expected = df.withColumn("p", F.row_number().over(Window.partitionBy("g").orderBy("t", "id")).cast("long"))
    assert _same(position_in_group(df, ["g"], ["t", "id"], "p", slices=5), expected)


def test_scan_over_all_rows_as_one_group(spark):
    df = _data(spark, n=3000, seed=4)
    frame = Window.partitionBy(F.lit(1)).orderBy("t", "id").rowsBetween(Window.unboundedPreceding, -1)
    expected = df.withColumn("m", F.max("v").over(frame))
    assert _same(running_aggregate(df, [], ["t", "id"], "v", "m", "max", False, slices=6), expected)


from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st


@settings(max_examples=4, deadline=None, phases=[Phase.generate], suppress_health_check=list(HealthCheck))
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(0, 20), st.one_of(st.none(), st.integers(-50, 50))),
        min_size=1,
        max_size=80,
    ),
    st.integers(1, 6),
)
def test_scan_matches_plain_python(spark, rows, slices):
    data = [(g, t, i, v) for i, (g, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "g string, t int, id int, v long")
    expected = {}
    state = {}
    for g, t, i, v in sorted(data, key=lambda r: (r[1], r[2])):
        best, count = state.get(g, (None, 0))
        if v is not None and (best is None or v > best):
            best = v
        state[g] = (best, count + 1)
        expected[i] = state[g]
    got = {
        r.id: (r.m, r.p)
        for r in position_in_group(
            running_aggregate(df, ["g"], ["t", "id"], "v", "m", "max", True, slices=slices), ["g"], ["t", "id"], "p", slices=slices
        ).collect()
    }
    assert got == expected
