"""The latency monitor as a restartable stream over the persons and ages topics.

Both topics are read as streams and merged into one stream keyed by full name. Spark's state
store keeps the latest input time of each name. Within a micro-batch the inputs are applied
first; each output is matched to the latest applied input with ``in_ms <= out_ms``, or
reported as a miss.

Names are dealt to a fixed number of groups, so that Python is called once per group and
micro-batch and not once per name; only the names of a micro-batch are read from the state and written back. One
group's rows of a micro-batch are handled together, as 25 bytes each beside the distinct names:
bound the size of micro-batches with ``maxFilesPerTrigger`` or ``maxOffsetsPerTrigger``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle, TimerValues

from streamlens.functions import epoch_ms, full_name, utf8_text
from streamlens.sources.json_codec import decode_person_json
from streamlens.sources.tables import fresh_dir, table_path
from streamlens.sources.topics import read_topic
from streamlens.streaming.runner import run_to_end, start

OUTPUT_SCHEMA = (
    "partition INT, offset BIGINT, key STRING, out_ms BIGINT, in_ms BIGINT, latency_ms BIGINT, matched BOOLEAN"
)
# Groups that names are dealt to; part of a stream's state, so it can't change later on.
NAME_GROUPS = 64
# The state store that keyed map state needs.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# What is kept of a micro-batch's rows while a group is handled.
ROW = np.dtype([("name", "i4"), ("ms", "i8"), ("side", "i1"), ("partition", "i4"), ("offset", "i8")])
# Stands for no input time.
NEVER = np.iinfo(np.int64).min
# Rows that are handed back to Spark at once.
OUTPUT_ROWS = 10_000


class LatestInputs(StatefulProcessor):
    """Matches outputs to inputs and keeps each name's latest input time."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getMapState("last_input", "name string", "ms long")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        numbers: dict[str, int] = {}
        table = np.concatenate([compact(frame, numbers) for frame in rows])
        names = np.array([*numbers, None], object)  # without a name the number is -1
        known = np.full(len(names), NEVER)
        for name, number in numbers.items():
            value = self.last.getValue((name,))
            if value:
                known[number] = value[0]
        table = table[np.lexsort((table["side"], table["ms"], table["name"]))]
        is_input = (table["side"] == 0) & (table["name"] >= 0)
        latest = known.copy()
        np.maximum.at(latest, table["name"][is_input], table["ms"][is_input])
        for number in np.flatnonzero(latest > known):
            self.last.updateValue((names[number],), (int(latest[number]),))
        # Latest input at or before each output, by name; inputs come first among equal times.
        before = np.maximum.accumulate(np.where(is_input, np.arange(len(table)), -1))
        outputs = np.flatnonzero(table["side"] == 1)
        for start_at in range(0, len(outputs), OUTPUT_ROWS):
            at = outputs[start_at : start_at + OUTPUT_ROWS]
            out, last = table[at], table[before[at]]
            same = (before[at] >= 0) & (last["name"] == out["name"])
            earlier = known[out["name"]]
            in_ms = np.maximum(np.where(same, last["ms"], NEVER), np.where(earlier <= out["ms"], earlier, NEVER))
            missed = in_ms == NEVER
            yield pd.DataFrame(
                {
                    "partition": out["partition"],
                    "offset": out["offset"],
                    "key": names[out["name"]],
                    "out_ms": out["ms"],
                    "in_ms": pd.arrays.IntegerArray(in_ms, missed),
                    "latency_ms": pd.arrays.IntegerArray(np.where(missed, 0, out["ms"] - in_ms), missed),
                    "matched": ~missed,
                }
            )


def compact(frame: pd.DataFrame, numbers: dict[str, int]) -> np.ndarray:
    """Rows as 25 bytes each, with a number for each name; new names are added to ``numbers``."""
    codes, names = pd.factorize(frame["key"])
    number = np.array([*[numbers.setdefault(name, len(numbers)) for name in names], -1])
    out = np.empty(len(frame), ROW)
    out["name"] = number[codes]
    for column in ("ms", "side", "partition", "offset"):
        out[column] = frame[column].astype("int64")
    return out


def tagged_stream(persons: DataFrame, ages: DataFrame) -> DataFrame:
    """Valid person inputs (side 0) and age outputs (side 1) keyed by full name."""
    inputs = decode_person_json(persons).where(F.col("valid")).select(
        full_name("firstName", "lastName").alias("key"),
        epoch_ms("timestamp").alias("ms"),
        F.lit(0).alias("side"),
        "partition",
        "offset",
    )
    outputs = ages.select(
        utf8_text("key").alias("key"),
        epoch_ms("timestamp").alias("ms"),
        F.lit(1).alias("side"),
        "partition",
        "offset",
    )
    return inputs.unionByName(outputs)


def start_latency_stream(
    spark: SparkSession,
    input_topic: str,
    output_topic: str,
    sink: str,
    checkpoint: str,
    trigger: dict | None = None,
    source_options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Stream latency rows of the ages topic relative to the persons topic into ``sink``.

    State and progress are kept in ``checkpoint``, so a stopped stream goes on where it was.
    """
    persons = read_topic(spark, input_topic, streaming=True, options=source_options)
    ages = read_topic(spark, output_topic, streaming=True, options=source_options)
    rows = tagged_stream(persons, ages).withColumn("name_group", F.pmod(F.hash("key"), F.lit(NAME_GROUPS)))
    matched = rows.groupBy("name_group").transformWithStateInPandas(LatestInputs(), OUTPUT_SCHEMA, "append", "None")
    # The stream takes over the session's settings when it starts.
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    spark.conf.set(setting, STATE_STORE)
    try:
        return start(
            lambda: matched.writeStream.outputMode("append").format("parquet").option("path", sink), checkpoint, "processor_latency", trigger
        )
    finally:
        spark.conf.set(setting, before)


def processor_latency_stream(spark: SparkSession, base: str) -> DataFrame:
    """Run the latency stream over both whole topics and read its sink."""
    work = fresh_dir(spark, "latency-stream")
    q = start_latency_stream(
        spark, table_path(base, "person_json_topic"), table_path(base, "age_topic"), f"{work}/sink", f"{work}/checkpoint"
    )
    run_to_end(q)
    cols = ["partition", "offset", "key", "out_ms", "in_ms", "latency_ms", "matched"]
    return spark.read.parquet(f"{work}/sink").select(*cols)
