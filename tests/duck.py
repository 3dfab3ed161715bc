"""DuckDB helpers for comparing jobs with their SQL statements."""

import datetime
import os

import duckdb

TOPIC_AND_SHARED_TABLES = [
    "person_json_topic", "person_avro_topic", "age_topic", "event_topic", "person_roster",
    "schema_registry", "group_offsets", "customer", "nation", "events",
]


def connect(base):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TOPIC_AND_SHARED_TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        return round(v, 9)
    return v


def rows(seq):
    return sorted((tuple(_norm(v) for v in r) for r in seq), key=repr)


def assert_same(df, con, sql):
    got = rows(df.collect())
    exp = rows(con.execute(sql).fetchall())
    assert len(got) == len(exp)
    assert got == exp
