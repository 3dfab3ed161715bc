from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from streamlens.functions import age_years, format_instant_utc, full_name, parse_birth_date, second_of_minute, window_start_ms


def _ms(s):
    return int(datetime.fromisoformat(s.replace("Z", "+00:00")).timestamp() * 1000)


AGE_CASES = [
    ("1990-05-15T12:00:00Z", "UTC", date(2024, 5, 14), 33),
    ("1990-05-15T12:00:00Z", "UTC", date(2024, 5, 15), 34),
    ("1990-05-15T02:00:00Z", "America/New_York", date(2024, 5, 14), 34),
    ("2000-02-29T00:00:00Z", "UTC", date(2023, 2, 28), 22),
    ("2000-02-29T00:00:00Z", "UTC", date(2023, 3, 1), 23),
    ("2000-02-29T00:00:00Z", "UTC", date(2024, 2, 29), 24),
    ("1969-12-31T23:59:59.999Z", "UTC", date(2024, 12, 31), 55),
    ("2025-06-01T00:00:00Z", "UTC", date(2025, 1, 1), 0),
    ("2026-06-01T00:00:00Z", "UTC", date(2025, 1, 1), -1),
]


@pytest.mark.parametrize("birth, zone, as_of, age", AGE_CASES)
def test_age_cases(spark, birth, zone, as_of, age):
    df = spark.createDataFrame([(_ms(birth),)], "ms long").select(F.timestamp_millis("ms").alias("b"))
    assert df.select(age_years("b", as_of, zone)).first()[0] == age


def test_age_ignores_session_zone(spark):
    df = spark.createDataFrame([(_ms("1990-05-15T02:00:00Z"),)], "ms long").select(F.timestamp_millis("ms").alias("b"))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(age_years("b", date(2024, 5, 14), "UTC")).first()[0] == 33
        assert df.select(format_instant_utc("b")).first()[0] == "1990-05-15T02:00:00.000+00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


BIRTH_TEXTS = [
    ("1990-05-15T12:00:00.000+00:00", 642772800000),
    ("1990-05-15T12:00:00.000+0000", 642772800000),
    ("1990-05-15T12:00:00.000Z", 642772800000),
    ("1990-05-15T12:00:00Z", 642772800000),
    ("1990-05-15T12:00:00", 642772800000),
    ("1990-05-15T14:00:00.000+02:00", 642772800000),
    ("1990-05-15", 642729600000),
    ("Tue, 15 May 1990 12:00:00 GMT", 642772800000),
    ("642772800000", 642772800000),
    ("-1", -1),
    ("nope", None),
    ("2004-04-19T25:61:00", None),
    ("2023-02-29", None),
    ("1990-5-15", None),
    ("Fri, 31 Feb 1990 12:00:00 GMT", None),
    ("", None),
    (None, None),
]


@pytest.mark.parametrize("text, ms", BIRTH_TEXTS)
def test_birth_date_forms(spark, text, ms):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(F.unix_millis(parse_birth_date("t"))).first()[0] == ms


def test_full_name_keeps_text(spark):
    df = spark.createDataFrame([("Ada", "Li"), (None, "Li"), (" Zoë", None)], "f string, l string")
    got = [r[0] for r in df.select(full_name("f", "l")).collect()]
    assert got == ["Ada Li", "null Li", " Zoë null"]


def test_window_and_second(spark):
    df = spark.createDataFrame([(1704067205123,), (-1,), (0,)], "ms long")
    got = df.select(window_start_ms("ms", 10000), second_of_minute("ms")).collect()
    assert [tuple(r) for r in got] == [(1704067200000, 5), (-10000, 59), (0, 0)]
