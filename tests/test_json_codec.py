import os

import pytest
from pyspark.sql import functions as F

from streamlens.functions import full_name
from streamlens.plans import ages as A
from streamlens.sources.json_codec import decode_person_json, person_json

import plain_json_rules


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_matches_python_rules(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    topic = A.persons_json_topic(spark, base)
    got = {
        (r.partition, r.offset): r
        for r in decode_person_json(topic).select(
            "partition", "offset", "reason", "firstName", "lastName", F.unix_millis("birthDate").alias("ms"), "city", "ipAddress"
        ).collect()
    }
    source = topic.select("partition", "offset", "value").collect()
    assert len(got) == len(source)
    for r in source:
        reason, fields = plain_json_rules.decode(r.value)
        g = got[(r.partition, r.offset)]
        assert g.reason == reason, (r.value, g.reason, reason)
        if fields is not None:
            assert (g.firstName, g.lastName, g.ms, g.city, g.ipAddress) == (
                fields["firstName"], fields["lastName"], fields["birth_ms"], fields["city"], fields["ipAddress"]
            )


BASE = {"firstName": "Ada", "lastName": "Li", "birthDate": "1990-05-15T12:00:00.000+00:00", "city": "Oslo", "ipAddress": "10.0.0.1"}


def _payload(**changes):
    import json

    d = dict(BASE)
    for k, v in changes.items():
        if v is KeyError:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d, separators=(",", ":"))


CASES = [
    (_payload(), ("Ada Li", "34")),
    (_payload(birthDate="1990-05-15T12:00:00.000+0000"), ("Ada Li", "34")),
    (_payload(birthDate="1990-05-15T12:00:00.000Z"), ("Ada Li", "34")),
    (_payload(birthDate="1990-05-15"), ("Ada Li", "34")),
    (_payload(birthDate="Tue, 15 May 1990 12:00:00 GMT"), ("Ada Li", "34")),
    (_payload(birthDate=642772800000), ("Ada Li", "34")),
    (_payload(birthDate="642772800000"), ("Ada Li", "34")),
    (_payload(city=KeyError, ipAddress=KeyError), ("Ada Li", "34")),
    (_payload() + " trailing", ("Ada Li", "34")),
    (_payload(lastName=KeyError), ("Ada null", "34")),
    (_payload(firstName=7), ("7 Li", "34")),
    (_payload(birthDate="nope"), ("k", None)),
    (_payload(birthDate=KeyError), ("k", None)),
    (_payload(x=1), ("k", None)),
    (_payload().replace("firstName", "FirstName"), ("k", None)),
    (_payload().replace('"', "'"), ("k", None)),
    ("{bad", ("k", None)),
    ("[]", ("k", None)),
    ("42", ("k", None)),
    ("null", ("k", None)),
    ("", ("k", None)),
    (None, ("k", None)),
]


def test_encode_exact_text_and_round_trip(spark, sf001):
    roster = A.person_roster(spark, sf001)
    encoded = roster.select("person_id", "firstName", "lastName", "birthDate", "city", "ipAddress", person_json().alias("value"))
    sample = spark.createDataFrame(
        [("Ada", "Li", 642772800000, "Oslo", "10.0.0.1")], "firstName string, lastName string, ms long, city string, ipAddress string"
    ).withColumn("birthDate", F.timestamp_millis("ms"))
    assert sample.select(person_json()).first()[0] == (
        '{"firstName":"Ada","lastName":"Li","birthDate":"1990-05-15T12:00:00.000+00:00","city":"Oslo","ipAddress":"10.0.0.1"}'
    )
    back = decode_person_json(encoded.withColumn("value", F.col("value").cast("binary")), keep=["person_id"]).alias("b")
    joined = back.join(roster.alias("r"), "person_id")
    with_birth = joined.where(F.col("r.birthDate").isNotNull())
    assert with_birth.where(~F.col("valid")).count() == 0
    same = (
        F.col("b.firstName").eqNullSafe(F.col("r.firstName"))
        & F.col("b.lastName").eqNullSafe(F.col("r.lastName"))
        & (F.col("b.birthDate") == F.col("r.birthDate"))
        & F.col("b.city").eqNullSafe(F.col("r.city"))
        & F.col("b.ipAddress").eqNullSafe(F.col("r.ipAddress"))
    )
    assert with_birth.where(~same).count() == 0


def test_escaping_only_where_needed(spark):
    # Made-up names with a quote, a backslash, a control character and non-ASCII text.
    df = spark.createDataFrame([('A"b\\c\x01', "Zoë", 0)], "firstName string, lastName string, ms long").select(
        "firstName", "lastName", F.timestamp_millis("ms").alias("birthDate"), F.lit(None).cast("string").alias("city"),
        F.lit("x").alias("ipAddress"),
    )
    text = df.select(person_json()).first()[0]
    import json

    assert json.loads(text)["firstName"] == 'A"b\\c\x01'
    assert "Zoë" in text and '"city":null' in text


def test_full_name_key_in_lenient_job(spark, sf0001):
    out = A.ages_json_lenient(spark, sf0001)
    assert out.count() == A.persons_json_topic(spark, sf0001).count()
    decoded = A.decoded_persons_json(spark, sf0001).where("valid").select(
        "partition", "offset", full_name("firstName", "lastName").alias("name")
    )
    joined = out.join(decoded, ["partition", "offset"])
    assert joined.where(F.col("key") != F.col("name")).count() == 0


def test_numbers_keep_the_text_they_were_sent_with(spark):
    # Invented payloads: text of the city field, and what it decodes to.
    cases = {
        "1.10": "1.10", "1e3": "1e3", "1E+2": "1E+2", "-0": "-0", "-0.0": "-0.0", "0.1000": "0.1000", "1.0e-7": "1.0e-7", "7": "7", "1e400": "1e400",
        "123456789012345678.123456789": "123456789012345678.123456789", "100000000000000000000000": "100000000000000000000000",
        '"1.10"': "1.10", '"10", "firstName": 1e1': "10", '1e1, "city": "10"': "10", '"a\\"city\\": 5"': 'a"city": 5', "null": None,
    }
    rows = [(want, '{"ipAddress":"10.0","birthDate":"2000-01-01", "city" : %s}' % sent) for sent, want in cases.items()]
    got = decode_person_json(spark.createDataFrame(rows, "want string, value string")).collect()
    assert [(r.city, r.ipAddress, r.valid) for r in got] == [(r.want, "10.0", True) for r in got]
