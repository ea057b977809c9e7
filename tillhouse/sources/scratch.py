"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources import files

# Scratch paths to delete when the innermost ``released_afterwards`` block exits.
_PENDING_CLEANUP: ContextVar[list[tuple[SparkSession, str]]] = ContextVar("to_release")


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, dense: bool = False
) -> DataFrame:
    """Compute a DataFrame once, write it to Parquet and read it back, using ``spark`` if given.

    This truncates lineage like a reliable checkpoint. Unlike a checkpoint, the result has accurate
    size statistics for join planning and supports column pruning. ``dense`` applies the compression
    and encoding of stored tables, which benefits large tables of IDs and amounts.
    """
    spark = spark or rows.sparkSession
    path = scratch_path(spark)
    _PENDING_CLEANUP.get([]).append((spark, path))
    rows.write.options(**(files.COMPACT_PARQUET_OPTIONS if dense else {})).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def released_afterwards() -> Iterator[None]:
    """Delete the data that ``materialize`` wrote in this block on exit. No DataFrame used later may depend on it."""
    token = _PENDING_CLEANUP.set(pending_cleanup := [])
    try:
        yield
    finally:
        _PENDING_CLEANUP.reset(token)
        for spark, location in pending_cleanup:
            file_system, path = files.locate(spark, location)
            file_system.delete(path, True)


def materialize_steps(
    rows: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the steps in order, materializing after each one, and return the final result.

    Once a step's result is written, its intermediate data and the previous result are deleted, so at
    most two step results are stored at a time. The input ``rows`` are never deleted.
    """
    last_output = []
    for step in steps:
        with released_afterwards():
            pending_cleanup = _PENDING_CLEANUP.get()
            pending_cleanup += last_output
            rows = materialize(step(rows))
            last_output = [pending_cleanup.pop()]
    _PENDING_CLEANUP.get([]).extend(last_output)
    return rows


def scratch_path(spark: SparkSession) -> str:
    """An unused path under ``spark.checkpoint.dir`` that lasts until the application ends."""
    return f"{_get_app_scratch_dir(spark, _get_checkpoint_dir(spark))}/{uuid4().hex}"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach."
    )


@cache
def _get_app_scratch_dir(spark: SparkSession, shared: str) -> str:
    scratch_dir = f"{shared}/tillhouse-{uuid4().hex}"
    file_system, path = files.locate(spark, scratch_dir)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return scratch_dir
