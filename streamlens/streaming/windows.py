"""Window counts as a restartable stream in update mode.

Spark keeps one count per window in its state store for as long as the
watermark allows: with a lateness of 24 hours a record up to a day behind
the largest event time seen still updates its window. Every micro-batch
emits the windows whose counts changed; the sink stores each batch's updates
under its batch id, so the table of counts is the latest update per window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamlens.sources.sinks import path_exists
from streamlens.sources.tables import fresh_dir, table_path
from streamlens.sources.topics import read_topic
from streamlens.functions import floor_div
from streamlens.streaming.runner import batch_path, run_to_end, start, write_batch


def windowed_counts(stream: DataFrame, size: str = "10 seconds", lateness: str = "24 hours") -> DataFrame:
    """Streaming global count per event-time window: window_start_ms, records."""
    counted = (
        stream.withWatermark("timestamp", lateness)
        .groupBy(F.window("timestamp", size).alias("w"))
        .agg(F.count(F.lit(1)).alias("records"))
    )
    return counted.select(F.unix_millis("w.start").alias("window_start_ms"), "records")


def start_window_counts_stream(
    spark: SparkSession,
    input_topic: str,
    updates: str,
    checkpoint: str,
    size: str = "10 seconds",
    lateness: str = "24 hours",
    trigger: dict | None = None,
    source_options: dict[str, str] | None = None,
    table: str | None = None,
) -> StreamingQuery:
    """Stream window counts; each micro-batch's changed windows go to ``updates``.

    With ``table``, every micro-batch's updates are also upserted into that
    counts table (see :func:`upsert_counts`).
    """
    stream = read_topic(spark, input_topic, streaming=True, options=source_options)
    counts = windowed_counts(stream, size, lateness)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        stamped = batch.withColumn("batch", F.lit(batch_id).cast("long"))
        write_batch(stamped, updates, batch_id)
        if table is not None:
            upsert_counts(batch.sparkSession, batch.sparkSession.read.parquet(batch_path(updates, batch_id)), table)

    return start(
        lambda: counts.writeStream.outputMode("update").foreachBatch(upsert), checkpoint, "window_counts", trigger
    )


def upsert_counts(spark: SparkSession, updates: DataFrame, table: str) -> None:
    """Upsert window counts into a table partitioned by the windows' UTC day.

    Updates carry a window's new total, so the merge keeps the row of the
    latest batch per window. Only the days that the updates touch are read
    and rewritten (dynamic partition overwrite), so the cost follows the
    batch, not the table. Re-applying the same updates changes nothing.
    """
    day = F.date_from_unix_date(floor_div(F.col("window_start_ms"), 86_400_000).cast("int"))
    fresh = updates.select("window_start_ms", "records", "batch").withColumn("day", day)
    exists = path_exists(spark, table)
    if exists:
        current = spark.read.parquet(table)
        # Literal days let Spark skip the table's other folders.
        touched = [r.day for r in fresh.select("day").distinct().collect()]
        current = current.where(F.col("day").isin(touched)).select(*fresh.columns)
        merged = current.unionByName(fresh)
    else:
        merged = fresh
    latest = merged.groupBy("day", "window_start_ms").agg(
        F.max(F.struct("batch", "records")).alias("_last")
    ).select("window_start_ms", F.col("_last.records").alias("records"), F.col("_last.batch").alias("batch"), "day")
    if exists:
        # The merge reads the partitions it replaces, so it is materialised first.
        latest = latest.checkpoint(eager=True)
    (
        latest.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(table)
    )


def read_counts_table(spark: SparkSession, table: str) -> DataFrame:
    """The upserted counts table as key/value text records."""
    return spark.read.parquet(table).select(
        F.col("window_start_ms").cast("string").alias("key"), F.col("records").cast("string").alias("value")
    )


def current_counts(spark: SparkSession, updates: str) -> DataFrame:
    """The table of counts: the latest update per window, as key/value text."""
    latest = spark.read.parquet(updates).groupBy("window_start_ms").agg(
        F.max_by("records", "batch").alias("records")
    )
    return latest.select(
        F.col("window_start_ms").cast("string").alias("key"), F.col("records").cast("string").alias("value")
    )


def window_counts_stream(spark: SparkSession, base: str) -> DataFrame:
    """Run the window-count stream over the whole events topic and read the counts table."""
    work = fresh_dir(spark, "window-counts-stream")
    q = start_window_counts_stream(
        spark, table_path(base, "event_topic"), f"{work}/updates", f"{work}/checkpoint", table=f"{work}/counts"
    )
    run_to_end(q)
    return read_counts_table(spark, f"{work}/counts")


def start_final_window_counts_stream(
    spark: SparkSession,
    input_topic: str,
    sink: str,
    checkpoint: str,
    size: str = "10 seconds",
    grace: str = "10 seconds",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Emit each window's count once, after the watermark passes its end plus ``grace``.

    Append mode writes a window only when it can no longer change; records
    later than the grace period are dropped.
    """
    stream = read_topic(spark, input_topic, streaming=True)
    counts = windowed_counts(stream, size, grace)
    return start(
        lambda: counts.writeStream.outputMode("append").format("parquet").option("path", sink),
        checkpoint,
        "final_window_counts",
        trigger,
    )




def window_counts_final_only_stream(spark: SparkSession, base: str) -> DataFrame:
    """Run the final-only window stream over the whole events topic and read what it emitted."""
    work = fresh_dir(spark, "final-window-counts")
    q = start_final_window_counts_stream(spark, table_path(base, "event_topic"), f"{work}/sink", f"{work}/checkpoint")
    run_to_end(q)
    return spark.read.schema("window_start_ms BIGINT, records BIGINT").parquet(f"{work}/sink")
