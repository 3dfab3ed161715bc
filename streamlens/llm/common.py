"""Helpers shared by the corpus operators."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame

from streamlens.sources.tables import shared_dir

# Text bytes that one vectorised step works on; bounds a task's memory.
SLICE_BYTES = 2_000_000
# The same for steps that work on a slice's distinct words, which larger slices share more of.
WORD_SLICE_BYTES = 6_000_000
# Partitions that ``in_few_tasks`` leaves at least, as a cluster may still be growing.
LEAST_TASKS = 32


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def in_few_tasks(df: DataFrame) -> DataFrame:
    """``df`` in about as many partitions as the cluster works on at once.

    For steps that return a vector of fixed size for each partition, however few rows it has.
    """
    return df.coalesce(max(LEAST_TASKS, 2 * df.sparkSession.sparkContext.defaultParallelism))


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.Table]:
    """Split Arrow batches so that a slice holds about ``limit`` bytes of ``column`` (or one row).

    In a column of lists, an item counts as 8 bytes.
    """
    for batch in batches:
        table = pa.table(batch)
        lists = pa.types.is_list(table[column].type)
        sizes = pa.compute.list_value_length(table[column]) if lists else pa.compute.binary_length(table[column])
        sizes = pa.compute.fill_null(sizes, 0).to_numpy().astype(np.int64) * (8 if lists else 1)
        block = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = np.flatnonzero(np.diff(block)) + 1
        for lo, hi in zip([0, *cuts], [*cuts, len(sizes)], strict=True):
            if hi > lo:
                yield table.slice(lo, hi - lo)
        # Python workers live on between tasks; what they keep adds up.
        pa.default_memory_pool().release_unused()


def text_bytes(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all rows end to end, and each row's start (one more than rows); null is empty."""
    values = pa.compute.fill_null(column, "").cast(pa.large_string()).combine_chunks()
    if isinstance(values, pa.ChunkedArray):
        values = pa.concat_arrays(values.chunks) if values.num_chunks else pa.array([], pa.large_string())
    _, offsets, data = values.buffers()
    starts = np.frombuffer(offsets, np.int64)[values.offset : values.offset + len(values) + 1] if offsets else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8)[starts[0] : starts[-1]] if data else np.zeros(0, np.uint8)
    return raw, starts - starts[0]


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All integers of the ranges [start, start + length), one range after another."""
    total = int(lengths.sum())
    first = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return first + np.arange(total)


def merged(rows: DataFrame, combine: np.ufunc, dtype: str, fan_in: int = 32) -> np.ndarray | None:
    """Combine the equally long vectors in the only, binary column of ``rows`` up a tree of tasks.

    Vectors travel compressed. The driver gets one vector, or None if there are no rows.
    """
    name = rows.columns[0]

    def combine_some(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for packed in batch.column(0):
                vector = np.frombuffer(zlib.decompress(packed.as_py()), dtype)
                total = vector.copy() if total is None else combine(total, vector, out=total)
        if total is not None:
            yield packed_rows(name, [total])

    rows = checkpointed(rows)  # else counting the partitions would run the plan twice
    tasks = rows.rdd.getNumPartitions()
    while tasks > 1:
        tasks = -(-tasks // fan_in)
        rows = rows.repartition(tasks).mapInArrow(combine_some, rows.schema)
    last = rows.collect()
    vectors = [np.frombuffer(zlib.decompress(bytes(r[0])), dtype) for r in last]
    return reduce(combine, vectors) if vectors else None


def packed_rows(name: str, vectors: list[np.ndarray]) -> pa.RecordBatch:
    """Vectors as rows that ``merged`` can combine."""
    return pa.RecordBatch.from_arrays([pa.array([zlib.compress(np.ascontiguousarray(v), 1) for v in vectors], pa.binary())], names=[name])


# Bits of the filters below: 4 MB, whatever the number of ids.
FILTER_BITS = 25


def filter_slots(ids: np.ndarray) -> np.ndarray:
    """Each 64-bit id's place in a filter."""
    return ((ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


class Filter(np.ndarray):
    """A filter's bytes; as most are zero for few ids, tasks get them compressed."""

    def __reduce_ex__(self, protocol: int) -> tuple:
        return unpacked_filter, (zlib.compress(self.tobytes(), 1),)


def unpacked_filter(packed: bytes) -> Filter:
    return np.frombuffer(zlib.decompress(packed), np.uint8).view(Filter)


def id_filter(ids: DataFrame) -> Filter:
    """A fixed-size filter that lets all ids in the only column of ``ids`` pass, and few others."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = np.zeros(2**FILTER_BITS // 8, np.uint8)
        for batch in batches:
            slots = filter_slots(batch.column(0).to_numpy(zero_copy_only=False))
            np.bitwise_or.at(packed, slots >> 3, np.uint8(128) >> (slots & 7).astype(np.uint8))
        if packed.any():
            yield packed_rows("slots", [packed])

    packed = merged(in_few_tasks(ids).mapInArrow(mark, "slots binary"), np.bitwise_or, "u1")
    return (np.zeros(2**FILTER_BITS // 8, np.uint8) if packed is None else packed).view(Filter)


def may_pass(packed: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which ids pass a filter."""
    slots = filter_slots(ids)
    return (np.asarray(packed)[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8)) & 1 == 1
