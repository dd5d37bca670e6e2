"""Spark session defaults and helpers for checkpoint and scratch directories."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from custodymart import filesystem

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 << 20

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scratch_parent: ContextVar[str | None] = ContextVar("scratch_parent", default=None)


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("custodymart").config(
        map={**SESSION_DEFAULTS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config values, restoring the originals on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def prefer_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to a few megabytes, unless a limit is already configured.

    An executor holds several off-heap copies of each batch, which uses significant memory at Spark's default size.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, which must be accessible to all executors and survive executor loss.

    The directory is configured by ``spark.checkpoint.dir``. If none is set, a local session falls back to
    a temporary directory and any other session raises an error.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="custodymart-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the active :func:`temporary_scratch` directory, or else the checkpoint directory."""
    return f"{_scratch_parent.get() or shared_folder(spark)}/custodymart-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Place scratch files in a temporary directory that is deleted on exit. Write results before leaving the block."""
    scratch_dir = new_scratch_path(spark)
    token = _scratch_parent.set(scratch_dir)
    try:
        yield
    finally:
        _scratch_parent.reset(token)
        fs, path = filesystem.resolve_path(spark, scratch_dir)
        fs.delete(path, True)


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if set, otherwise a new scratch path for an ad hoc run."""
    return out_dir or new_scratch_path(spark)


def checkpointed(rows: DataFrame, read_in: SparkSession | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet in the checkpoint directory so that the result survives executor loss.

    Unlike ``DataFrame.checkpoint``, Parquet supports column pruning and gives the optimizer accurate size
    statistics. Inherited size estimates would multiply with every join in an iterative algorithm.
    """
    checkpoint_path = new_scratch_path(rows.sparkSession)
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(checkpoint_path)
    return (
        (read_in or rows.sparkSession).read.schema(rows.schema).parquet(checkpoint_path)
    )


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
