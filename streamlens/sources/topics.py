"""Topics as tables with the record envelope.

A topic is read either as a batch snapshot or as a stream. Snapshots are
Parquet files with the envelope schema; ``format="kafka"`` reads a live
topic through Spark's Kafka connector with the same columns.

Jobs append to a Parquet topic in runs (folders ``run=<n>``). A key's records
share a partition, and a later one always has a greater offset. A run also
holds the ends of all partitions, and how far the job had read its own input:
both count only once the records do.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions import utf8_text
from streamlens.operators.scan import ordered_parts
from streamlens.schemas import ENVELOPE, GROUP_OFFSETS
from streamlens.sources.offsets import latest_commits
from streamlens.sources.sinks import commit_step, last_step, path_exists, side_table, stage_step

# Partitions that appended records are spread over.
TOPIC_PARTITIONS = 4
# Topics may hold files, folders of runs, or both.
FOLDERS = {"recursiveFileLookup": "true"}


def read_topic(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    format: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read a topic snapshot or stream with the envelope schema.

    For ``format="kafka"``, ``path`` is the topic name and ``options`` carry
    the broker settings; the connector must be on the class path.
    """
    options = dict(options or {})
    if format == "kafka":
        reader = spark.readStream if streaming else spark.read
        reader = reader.format("kafka").option("subscribe", path)
        if streaming:
            options.setdefault("startingOffsets", "earliest")
        df = reader.options(**options).load()
        return df.select(*[c.name for c in ENVELOPE.fields])
    if streaming:
        return spark.readStream.schema(ENVELOPE).options(**FOLDERS, **options).format(format).load(as_glob(path))
    return spark.read.schema(ENVELOPE).options(**FOLDERS, **options).format(format).load(path)


def as_glob(path: str) -> str:
    """The same path written as a glob pattern.

    The file stream source accepts a folder or a glob but not a path naming a
    single file; a one-character class on the last character matches exactly
    the same file or folder either way.
    """
    if any(ch in path for ch in "*?[{") or not path.rstrip("/"):
        return path
    p = path.rstrip("/")
    return f"{p[:-1]}[{p[-1]}]"


def topic_text(df: DataFrame) -> DataFrame:
    """Key and value bytes as UTF-8 text, keeping the other envelope columns."""
    return df.select(
        "partition",
        "offset",
        utf8_text("key").alias("key"),
        utf8_text("value").alias("value"),
        "timestamp",
    )


def to_records(
    df: DataFrame,
    key: Column | str | None,
    value: Column | str,
    timestamp: Column | str | None = None,
    order: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Shape rows as key/value records ready for a topic sink.

    ``key=None`` gives unkeyed records. Text keys and values are encoded as
    UTF-8 bytes; binary ones pass through. ``order`` names the columns that say
    which of a key's records comes first, and ``keep`` columns to store beside the record.
    """

    def as_bytes(c: Column | str | None) -> Column:
        if c is None:
            return F.lit(None).cast("binary")
        c = F.col(c) if isinstance(c, str) else c
        return c.cast("binary")

    cols = [as_bytes(key).alias("key"), as_bytes(value).alias("value")]
    if timestamp is not None:
        cols.append((F.col(timestamp) if isinstance(timestamp, str) else timestamp).alias("timestamp"))
    if order:
        cols.append(F.struct(*order).alias("order"))
    return df.select(*cols, *keep)


def append_topic(
    df: DataFrame,
    path: str,
    format: str = "parquet",
    options: dict[str, str] | None = None,
    positions: DataFrame | None = None,
) -> None:
    """Append key/value records to a topic (batch).

    In a Parquet topic, records get the folder's name as topic, a partition by the hash
    of their key (null keys are dealt evenly), and the current time where they have none.
    Their offsets follow the partition's last one without gaps, in the order of column
    ``order`` if there is one, else of ``timestamp``. ``positions`` (see
    :func:`group_positions`) are committed together with the records. Of two jobs that append at
    once, one fails. The Kafka sink orders and stamps records itself, so an event time travels in a header there.
    """
    if format == "kafka":
        out = df.drop("order")
        if "timestamp" in df.columns:
            out = out.withColumn(
                "headers",
                F.array(
                    F.struct(
                        F.lit("event_time_ms").alias("key"),
                        F.unix_millis("timestamp").cast("string").cast("binary").alias("value"),
                    )
                ),
            ).drop("timestamp")
        out.write.format("kafka").option("topic", path).options(**(options or {})).save()
        return
    commit_records(df.sparkSession, path, *stage_records(df, path, positions))


def stage_records(df: DataFrame, path: str, positions: DataFrame | None = None, partitions: int = TOPIC_PARTITIONS) -> tuple[str, int]:
    """Write the next run of a Parquet topic without showing it to readers; returns its folder and number."""
    spark = df.sparkSession
    previous = last_step(spark, path, "run")
    ends = {r["partition"]: r["next_offset"] for r in partition_ends(spark, path).collect()}
    name = path.rstrip("/").rsplit("/", 1)[-1].removesuffix(".parquet")
    by_key = F.pmod(F.hash("key"), F.lit(partitions))
    dealt = F.pmod(F.monotonically_increasing_id(), F.lit(partitions)).cast("int")
    now = F.current_timestamp()
    time = F.coalesce("timestamp", now) if "timestamp" in df.columns else now
    placed = df.withColumns({"partition": F.when(F.col("key").isNull(), dealt).otherwise(by_key), "timestamp": time})
    stored, parts = ordered_parts(placed, "partition", ["order" if "order" in df.columns else "timestamp"])
    known = F.create_map(*[F.lit(int(v)) for item in ends.items() for v in item]) if ends else None
    end = F.lit(0) if known is None else F.coalesce(F.try_element_at(known, F.col("partition")), F.lit(0))
    parts = parts.withColumn("first_offset", end + F.col("before") - F.col("first"))
    records = stored.join(F.broadcast(parts.select("partition", "part", "first_offset")), ["partition", "part"])
    extra = [c for c in df.columns if c not in ("key", "value", "timestamp", "order")]
    records = records.select(
        "key", "value", F.lit(name).alias("topic"), "partition", (F.col("first_offset") + F.col("at")).alias("offset"), "timestamp", *extra
    )
    grown = parts.select("partition", (end + F.col("size")).cast("long").alias("next_offset"))
    grown = grown.unionByName(spark.createDataFrame([*ends.items()], "partition int, next_offset long"))
    side = {"ends": grown.groupBy("partition").agg(F.max("next_offset").alias("next_offset"))}
    committed = group_positions(spark, path)
    both = [p for p in (committed, positions) if p is not None]
    if both:
        side["positions"] = latest_commits(reduce(DataFrame.unionByName, both))
    return stage_step(path, records, side), 0 if previous is None else previous + 1


def commit_records(spark: SparkSession, path: str, staged: str, run: int) -> None:
    """Show a staged run to readers, with the positions that belong to it."""
    commit_step(spark, staged, path, "run", run)


def partition_ends(spark: SparkSession, path: str) -> DataFrame:
    """``partition, next_offset`` of a topic, from its last run; only a snapshot's records are read for that."""
    ends = side_table(spark, path, "run", "ends")
    if ends is None and path_exists(spark, path) and last_step(spark, path, "run") is None:
        ends = read_topic(spark, path).groupBy("partition").agg((F.max("offset") + 1).alias("next_offset"))
    return spark.createDataFrame([], "partition int, next_offset long") if ends is None else ends


def group_positions(spark: SparkSession, path: str) -> DataFrame | None:
    """Read positions of the jobs that write to a topic, as consumer-group commits; None if it holds none."""
    found = side_table(spark, path, "run", "positions")
    return None if found is None else found.select(*[f.name for f in GROUP_OFFSETS])
