"""Jobs over the records of all topics: copies and text views."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from streamlens.operators.records import retry_duplicates as find_copies
from streamlens.sources.tables import table_path
from streamlens.sources.topics import read_topic, topic_text as as_text

# Topic tables and the topic names their records carry.
TOPIC_TABLES = {
    "person_json_topic": "persons",
    "person_avro_topic": "persons-avro",
    "age_topic": "ages",
    "event_topic": "events",
}

# DuckDB statement of retry copies across the four topic tables.
RETRY_DUPLICATES_SQL = """
WITH r AS (
  SELECT * FROM person_json_topic UNION ALL SELECT * FROM person_avro_topic
  UNION ALL SELECT * FROM age_topic UNION ALL SELECT * FROM event_topic
)
SELECT topic, min_by("partition", ("partition", "offset")) AS "partition",
       min_by("offset", ("partition", "offset")) AS "offset", count(*) AS copies
FROM r GROUP BY topic, key, value, "timestamp" HAVING count(*) >= 2
"""

# DuckDB statement of the ages topic read as text.
TOPIC_TEXT_SQL = """
SELECT "partition", "offset", decode(key) AS key, decode(value) AS value, "timestamp" FROM age_topic
"""


def all_topics(spark: SparkSession, base: str) -> DataFrame:
    """The four topic tables as one envelope DataFrame."""
    parts = [read_topic(spark, table_path(base, t)) for t in TOPIC_TABLES]
    return reduce(DataFrame.unionByName, parts)


def retry_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Groups of records sent more than once (equal key, value and timestamp) in each topic."""
    return find_copies(all_topics(spark, base))


def topic_text(spark: SparkSession, base: str, table: str = "age_topic") -> DataFrame:
    """A topic's key and value bytes read as UTF-8 text, with the other envelope columns."""
    return as_text(read_topic(spark, table_path(base, table)))
