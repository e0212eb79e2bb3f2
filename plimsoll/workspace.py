"""Materialize intermediate results to shared storage so that they survive executor loss."""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from plimsoll.settings import overriding
from plimsoll.sources import files

_SCOPE_FOLDER: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may go without."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    resolved_dir = sc.getCheckpointDir()
    # Prefer the SparkContext's path because it includes the file system scheme, which tasks need.
    if resolved_dir and (
        not configured_dir or configured_dir.rstrip("/") + "/" in resolved_dir
    ):
        return resolved_dir
    if configured_dir:
        return files.qualify_path(configured_dir.rstrip("/"))
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="plimsoll-"))
    return sc.getCheckpointDir()


def new_output_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, for use when the caller gives no output path."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique temporary path in the shared directory, valid until the program or `scratch_scope` exits."""
    return f"{_SCOPE_FOLDER.get() or _scratch_root(get_shared_folder(spark))}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch data this thread wrote in the block. DataFrames backed by it become invalid."""
    with files.staging_folder(_scratch_root(get_shared_folder(spark))) as folder:
        token = _SCOPE_FOLDER.set(folder)
        try:
            yield
        finally:
            _SCOPE_FOLDER.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch storage and return a DataFrame that reads it back.

    This truncates lineage, freezes non-deterministic results, and gives the optimizer accurate
    size statistics for join planning. Upstream shuffle files are cleaned up immediately.
    """
    return _stored(rows, new_scratch_path(rows.sparkSession, "rows"))


def materialize_result(spark: SparkSession, work: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the DataFrame returned by `work` and delete its intermediate tables."""
    path = new_scratch_path(spark, "rows")
    with scratch_scope(spark):
        return _stored(work(), path)


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Like `materialize`, but also return aggregate metrics observed in the same pass."""
    observation = Observation()
    observed = rows.observe(
        observation, *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return materialize(observed), observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like `materialize`, but also return the row count."""
    materialized, metrics = materialize_with_metrics(rows, n_rows=count("*"))
    return materialized, metrics["n_rows"]


def _stored(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    with overriding(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@functools.cache
def _scratch_root(shared: str) -> str:
    return files.register_temp_folder(shared)
