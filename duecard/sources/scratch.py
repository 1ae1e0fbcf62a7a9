"""Intermediate tables materialized in the cluster's shared checkpoint directory.

They survive executor loss, truncate the lineage of iterative jobs, and give the planner accurate
size statistics for choosing join strategies.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from duecard.sources.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Writer options that compress ids and strings much better than the defaults, at about the same speed.
COMPACT_PARQUET = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}

_scoped_folder: ContextVar[str | None] = ContextVar("scoped_folder", default=None)
_application_folders: dict[tuple[str, str], str] = {}
_lock = Lock()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if root:
        return root
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="duecard-"))
    return context.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is cleaned up with the enclosing `scratch_scope`, or otherwise at application exit."""
    return (
        f"{_scoped_folder.get() or _application_folder(spark)}/{prefix}-{uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit. They must not be read afterwards."""
    folder = TemporaryFolder(spark, _application_folder(spark))
    token = _scoped_folder.set(folder.path)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def materialize(
    df: DataFrame, by: str | None = None, compact: bool = False
) -> DataFrame:
    """Write `df` to a scratch table and read it back, so it is computed only once.

    If `by` is given, the table is partitioned by that column to allow partition pruning.
    `compact` enables stronger compression.
    """
    return _write_and_reload(df, scratch_path(df.sparkSession, "table"), by, compact)


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize `df` and also return `metric`, a bounded-size aggregate observed during the write."""
    observation = Observation()
    return (
        materialize(df.observe(observation, metric.alias("value"))),
        observation.get["value"],
    )


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `df` and also return its row count, using a single job."""
    return materialize_with_metric(df, F.count("*"))


class IterationCheckpointer:
    """Checkpoints each iteration of a loop to a scratch table, keeping only the latest."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._latest: TemporaryFolder | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Materialize `df`, then delete the previous checkpoint, which must not be read afterwards."""
        previous = self._latest
        self._latest = TemporaryFolder(
            self._spark, _scoped_folder.get() or _application_folder(self._spark)
        )
        checkpoint_df = _write_and_reload(df, f"{self._latest.path}/table")
        if previous:
            previous.remove()
        return checkpoint_df


def _write_and_reload(
    df: DataFrame, path: str, by: str | None = None, compact: bool = False
) -> DataFrame:
    writer = df.write.options(**COMPACT_PARQUET) if compact else df.write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        path, partitionBy=by
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _application_folder(spark: SparkSession) -> str:
    with _lock:
        root = checkpoint_root(spark)
        key = (spark.sparkContext.applicationId, root)
        if key not in _application_folders:
            folder = TemporaryFolder(spark, root)
            folder.remove_at_exit()
            _application_folders[key] = folder.path
        return _application_folders[key]
