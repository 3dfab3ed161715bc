"""Locating tables and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` stored as Parquet under folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Batch read of a Parquet table; an explicit schema skips inference."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Stream checkpoints, sinks and materialised intermediates live here, so
    that they survive the loss of any executor.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder that every executor can reach"
            )
        # In local mode the one machine is the whole cluster, so a fresh local
        # folder is shared by every executor thread.
        d = tempfile.mkdtemp(prefix="streamlens-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return d.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


# Row limit under which a lookup table is broadcast to every task.
BROADCAST_MAX_ROWS = 100_000


def broadcast_checked(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The count reads at most ``max_rows + 1`` rows. Beyond the bound the table
    is returned unmarked and Spark plans a shuffled join (with adaptive skew
    handling) instead.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over the cluster's cores before CPU-heavy per-row work.

    A scan yields one task per file split; a small table stored as a single
    row group gives one task, which would leave every other core idle while
    payloads are decoded. When the scan has fewer partitions than the default
    parallelism, the rows are dealt round-robin to that many partitions;
    large inputs already have more splits than cores and pass unchanged.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
