"""Table sinks whose re-runs add nothing.

A folder of steps (``run=<n>`` of a topic, ``version=<n>`` of a table) grows by
one finished folder at a time. All tables of a step are written to a hidden
folder first, which then gets its name in one move: readers see a step whole or
not at all, and a job's data and its read positions can't part. This needs a
file system that renames folders in one step, as HDFS and local disks do.

Appends that must not repeat rows filter out positions already present (an
anti-join) before appending.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def _file_system(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the file system that holds it."""
    jpath, fs = _file_system(spark, path)
    return bool(fs.exists(jpath))


def last_step(spark: SparkSession, root: str, kind: str) -> int | None:
    """Number of the newest folder ``<kind>=<n>`` below ``root``, or None."""
    jpath, fs = _file_system(spark, root)
    if not fs.exists(jpath) or fs.getFileStatus(jpath).isFile():
        return None
    names = [status.getPath().getName() for status in fs.listStatus(jpath)]
    return max((int(n.split("=")[1]) for n in names if n.startswith(f"{kind}=")), default=None)


def step_path(root: str, kind: str, number: int) -> str:
    return f"{root.rstrip('/')}/{kind}={number}"


def stage_step(root: str, data: DataFrame, side: dict[str, DataFrame]) -> str:
    """Write a step's ``data`` and its small ``side`` tables to a hidden folder below ``root``; returns its path.

    Side tables lie in folders whose names begin with an underscore, which Spark's readers skip.
    """
    staged = f"{root.rstrip('/')}/_staged/{uuid.uuid4().hex}"
    data.write.parquet(staged)
    for name, table in side.items():
        table.coalesce(1).write.parquet(f"{staged}/_{name}")
    return staged


def commit_step(spark: SparkSession, staged: str, root: str, kind: str, number: int) -> None:
    """Give a staged folder its place among the steps; fails if another job took that number."""
    source, fs = _file_system(spark, staged)
    jvm, gateway = spark._jvm, spark.sparkContext._gateway
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark._jsc.hadoopConfiguration())
    replace_nothing = gateway.new_array(getattr(jvm, "org.apache.hadoop.fs.Options$Rename"), 0)
    context.rename(source, jvm.org.apache.hadoop.fs.Path(step_path(root, kind, number)), replace_nothing)


def side_table(spark: SparkSession, root: str, kind: str, name: str) -> DataFrame | None:
    """The newest step's side table ``name``, or None."""
    number = last_step(spark, root, kind)
    path = None if number is None else f"{step_path(root, kind, number)}/_{name}"
    return spark.read.parquet(path) if path and path_exists(spark, path) else None


def latest_version(spark: SparkSession, path: str) -> DataFrame | None:
    """Newest version of a versioned table (folders ``version=<n>``), or None."""
    number = last_step(spark, path, "version")
    return None if number is None else spark.read.parquet(step_path(path, "version", number))


def write_version(df: DataFrame, path: str, side: dict[str, DataFrame] | None = None) -> int:
    """Write ``df`` and its ``side`` tables as the next version of a table; returns its number."""
    previous = last_step(df.sparkSession, path, "version")
    number = 0 if previous is None else previous + 1
    commit_step(df.sparkSession, stage_step(path, df, side or {}), path, "version", number)
    return number


def _try_read(spark: SparkSession, path: str) -> DataFrame | None:
    if not path_exists(spark, path):
        return None
    try:
        df = spark.read.parquet(path)
        _ = df.schema
        return df
    except AnalysisException:
        return None


def append_new_positions(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    keys: Sequence[str],
    partition_by: Sequence[str] = (),
) -> int:
    """Append rows whose ``keys`` are not yet in the table at ``path``.

    When the table is partitioned and the partition columns are functions of
    the record (such as its day), they are part of the join so that Spark
    prunes the existing table to the partitions being written. Returns the
    number of rows appended.
    """
    existing = _try_read(spark, path)
    new = rows
    if existing is not None:
        join_keys = list(dict.fromkeys([*partition_by, *keys]))
        new = rows.join(existing.select(*join_keys), join_keys, "left_anti")
    # Count the appended rows while writing them, not in a second pass.
    observed = Observation("appended")
    writer = new.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(observed.get["rows"])
