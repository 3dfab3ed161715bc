"""Starting streams and idempotent micro-batch writes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start(
    writer_of: Callable[[], object],
    checkpoint: str,
    name: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start a stream from a configured ``DataStreamWriter`` factory.

    ``trigger`` is passed to ``DataStreamWriter.trigger``; the default
    processes everything available and then stops, as a scheduled run.
    """
    trigger = trigger or {"availableNow": True}
    writer = writer_of().option("checkpointLocation", checkpoint).queryName(name)
    return writer.trigger(**trigger).start()


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for a stream started with an ``availableNow`` trigger to finish."""
    finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError(f"stream {query.name} did not finish in {timeout_s} s")
    if query.exception() is not None:
        raise query.exception()


def batch_path(root: str, batch_id: int) -> str:
    """Folder of one micro-batch's output below a batch-folder sink."""
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing a partial earlier attempt.

    A micro-batch that is re-run after a failure has the same id and the same
    input, so overwriting its folder keeps the sink exactly-once.
    """
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))
