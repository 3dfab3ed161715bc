"""Ages jobs as restartable streams over the persons topics.

Each micro-batch is decoded, turned into (full name, age) records and written
with the batch id, together with the batch's quarantined records. A restart
resumes from the checkpoint; a batch that was cut short is re-run with the
same id and overwrites its own output, so every input record reaches the sink
exactly once.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamlens.operators.persons import ages_records
from streamlens.sources.avro_codec import decode_person_avro
from streamlens.sources.json_codec import decode_person_json
from streamlens.sources.tables import fresh_dir, spread, table_path
from streamlens.sources.topics import read_topic
from streamlens.schemas import SCHEMA_REGISTRY
from streamlens.streaming.runner import run_to_end, start, write_batch

AS_OF = date(2025, 2, 28)


def _ages_writer(decode, sink: str, quarantine: str | None, as_of: date, zone: str):
    """The micro-batch writer of the ages streams: ages and quarantine, each under the batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = decode(spread(batch)).persist()
        try:
            write_batch(ages_records(decoded, as_of, zone, "null"), sink, batch_id)
            if quarantine is not None:
                bad = decoded.where(~F.col("valid")).select("partition", "offset", "reason", "timestamp")
                write_batch(bad, quarantine, batch_id)
        finally:
            decoded.unpersist()

    return write


def start_ages_json_stream(
    spark: SparkSession,
    input_topic: str,
    sink: str,
    checkpoint: str,
    quarantine: str | None = None,
    as_of: date = AS_OF,
    zone: str = "UTC",
    trigger: dict | None = None,
    source_options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Stream the JSON persons topic into the ages sink (and quarantine)."""
    stream = read_topic(spark, input_topic, streaming=True, options=source_options)
    writer = _ages_writer(decode_person_json, sink, quarantine, as_of, zone)
    return start(lambda: stream.writeStream.foreachBatch(writer), checkpoint, "ages_json", trigger)


def start_ages_avro_stream(
    spark: SparkSession,
    input_topic: str,
    registry: DataFrame,
    sink: str,
    checkpoint: str,
    quarantine: str | None = None,
    as_of: date = AS_OF,
    zone: str = "UTC",
    trigger: dict | None = None,
    source_options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Stream the Avro persons topic into the ages sink; the registry is a static lookup."""
    stream = read_topic(spark, input_topic, streaming=True, options=source_options)
    writer = _ages_writer(lambda b: decode_person_avro(b, registry), sink, quarantine, as_of, zone)
    return start(lambda: stream.writeStream.foreachBatch(writer), checkpoint, "ages_avro", trigger)


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """All rows a batch-folder sink holds, without the batch id."""
    return spark.read.schema(schema).parquet(root)


def ages_json_stream(spark: SparkSession, base: str) -> DataFrame:
    """Run the JSON ages stream over the whole topic into a fresh sink and read the sink."""
    work = fresh_dir(spark, "ages-json-stream")
    q = start_ages_json_stream(
        spark, table_path(base, "person_json_topic"), f"{work}/sink", f"{work}/checkpoint", f"{work}/quarantine"
    )
    run_to_end(q)
    return spark.read.parquet(f"{work}/sink").select("partition", "offset", "key", "value", "timestamp")


def ages_avro_stream(spark: SparkSession, base: str) -> DataFrame:
    """Run the Avro ages stream over the whole topic into a fresh sink and read the sink."""
    work = fresh_dir(spark, "ages-avro-stream")
    registry = spark.read.schema(SCHEMA_REGISTRY).parquet(table_path(base, "schema_registry"))
    q = start_ages_avro_stream(
        spark,
        table_path(base, "person_avro_topic"),
        registry,
        f"{work}/sink",
        f"{work}/checkpoint",
        f"{work}/quarantine",
    )
    run_to_end(q)
    return spark.read.parquet(f"{work}/sink").select("partition", "offset", "key", "value", "timestamp")
