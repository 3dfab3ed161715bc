"""Schemas shared by the jobs.

Topics are stored with the record envelope that Spark's Kafka source also
produces, so a job can read either a live topic or a snapshot of one.
"""

from pyspark.sql import types as T

# Record envelope of every topic table.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# Person fields in payload order.
PERSON_FIELDS = ["firstName", "lastName", "birthDate", "city", "ipAddress"]

# Typed person row.
PERSON = T.StructType(
    [
        T.StructField("firstName", T.StringType()),
        T.StructField("lastName", T.StringType()),
        T.StructField("birthDate", T.TimestampType()),
        T.StructField("city", T.StringType()),
        T.StructField("ipAddress", T.StringType()),
    ]
)

# Arrival log of a topic, by one clock for all partitions.
EVENT_ARRIVALS = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

SCHEMA_REGISTRY = T.StructType(
    [
        T.StructField("schema_id", T.IntegerType()),
        T.StructField("subject", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("schema", T.StringType()),
        T.StructField("registered_at", T.TimestampType()),
    ]
)

GROUP_OFFSETS = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("next_offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

PERSON_ROSTER = T.StructType(
    [T.StructField("person_id", T.LongType())] + list(PERSON.fields)
)
