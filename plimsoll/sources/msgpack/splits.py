"""Split MessagePack files into byte ranges that tasks can read independently.

The format has no sync markers, yet one file may hold much of an archive. Large files are therefore
split speculatively: for each range, a task guesses the first record boundary from the preceding
bytes and parses from there. A guess is correct if and only if it equals the end offset found by
the previous range. Misaligned ranges are read again from that offset.
"""

import bisect
import codecs
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count_if,
    explode,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)

from plimsoll.settings import SPLIT_BYTES
from plimsoll.sources import files
from plimsoll.sources.catalog import Catalog
from plimsoll.sources.msgpack.wire import KIND, STRING, WIDTH, Block, DecodeError
from plimsoll.workspace import materialize_with_metrics

_SPLITS_PER_TASK = 8
_LOOKBACK_BYTES = 64 << 10
_WINDOW_BYTES = 1 << 20

# Errors that would recur on retry. Any other error propagates so that Spark retries the task.
NON_RETRYABLE_ERRORS = (
    FileNotFoundError,
    PermissionError,
    IsADirectoryError,
    NotADirectoryError,
)

_RANGE_COLUMNS = ["path", "size_bytes", "low", "high"]
_RANGE_STATS_SCHEMA = "path string, size_bytes long, low long, high long, start long, stop long, n_records long, fault string"
_RANGE_STATS_ARROW_SCHEMA = pa.schema(
    [("path", pa.string())]
    + [
        (name, pa.int64())
        for name in ("size_bytes", "low", "high", "start", "stop", "n_records")
    ]
    + [("fault", pa.string())]
)


def plan_splits(catalog: Catalog) -> DataFrame:
    """Expand the catalog to one row per split, repartitioned across tasks.

    Adds `byte_offset`, `n_bytes` and `first_pos`, the index of the split's first record. For a file
    that was split, `file_fault` and `file_good_bytes` repeat the file-level status on every split.
    """
    split_bytes = SPLIT_BYTES.get(catalog.files.sparkSession)
    size = zeroifnull("size_bytes")
    zero = lit(0).cast("bigint")
    splits = catalog.files.filter(size <= split_bytes).withColumns(
        {
            "byte_offset": zero,
            "n_bytes": size,
            "first_pos": zero,
            "file_fault": when(isnull("size_bytes"), "missing"),
            "file_good_bytes": zero,
        }
    )
    if catalog.largest > split_bytes:
        large_files = catalog.files.filter(size > split_bytes)
        splits = splits.unionByName(
            large_files.join(
                _cut(large_files, split_bytes, estimate_task_count(catalog)), "path"
            )
        )
    return splits.repartition(estimate_task_count(catalog), "path", "byte_offset")


def estimate_task_count(catalog: Catalog) -> int:
    """Estimate the number of read tasks needed to use every core and bound the work per task."""
    spark = catalog.files.sparkSession
    n_full_splits = math.ceil(catalog.n_bytes / SPLIT_BYTES.get(spark))
    return max(
        _task_count_for_splits(spark, n_full_splits),
        min(spark.sparkContext.defaultParallelism, catalog.n_files),
    )


def error_to_fault(error: OSError) -> str:
    """Map one of the `NON_RETRYABLE_ERRORS` to its fault name."""
    return "missing" if isinstance(error, FileNotFoundError) else "unreadable"


def _task_count_for_splits(spark: SparkSession, n_full_splits: int) -> int:
    return max(
        1,
        min(spark.sparkContext.defaultParallelism, n_full_splits),
        n_full_splits // _SPLITS_PER_TASK,
    )


def _cut(large_files: DataFrame, split_bytes: int, n_tasks: int) -> DataFrame:
    """Split large files on record boundaries, stopping at each file's first fault."""
    file_window = Window.partitionBy("path")
    running_window = file_window.orderBy("low")
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    low = col("low")
    start = col("start")
    expected_start = col("due")
    is_misaligned = expected_start.isNotNull() & (start != expected_start)
    # When a record spans several ranges, its end offset resolves all of them in one iteration.
    confirmed_end = F.max(when(col("confirmed"), col("stop"))).over(preceding_window)

    lower_bounds = sequence(lit(0), col("size_bytes") - 1, lit(split_bytes))
    ranges = large_files.select(
        "path", "size_bytes", explode(lower_bounds).alias("low")
    ).withColumns(
        {"high": least(low + split_bytes, "size_bytes"), "start": when(low == 0, low)}
    )
    range_stats = ranges.repartition(n_tasks).mapInArrow(
        _measure_ranges, _RANGE_STATS_SCHEMA
    )
    while True:
        checked_ranges, metrics = materialize_with_metrics(
            range_stats.withColumn(
                "due",
                lag(when(isnull("fault"), col("stop")), 1, 0).over(running_window),
            )
            .withColumn(
                "confirmed",
                bool_and(start.eqNullSafe(expected_start)).over(running_window),
            )
            .withColumn(
                "after_fault",
                bool_or(col("confirmed") & isnotnull("fault")).over(preceding_window),
            )
            .withColumn(
                "due",
                when(confirmed_end >= low, confirmed_end).otherwise(expected_start),
            )
            .filter("after_fault IS NOT TRUE"),
            n_wrong=count_if(is_misaligned),
        )
        if not metrics["n_wrong"]:
            break
        range_stats = (
            checked_ranges.filter(is_misaligned)
            .select(*_RANGE_COLUMNS, expected_start.alias("start"))
            .repartition(
                _task_count_for_splits(large_files.sparkSession, metrics["n_wrong"])
            )
            .mapInArrow(_measure_ranges, _RANGE_STATS_SCHEMA)
            .unionByName(
                checked_ranges.filter(~is_misaligned).select(
                    *_RANGE_STATS_ARROW_SCHEMA.names
                )
            )
        )
    return checked_ranges.select(
        "path",
        start.alias("byte_offset"),
        (col("stop") - start).alias("n_bytes"),
        zeroifnull(F.sum("n_records").over(preceding_window)).alias("first_pos"),
        F.max("fault").over(file_window).alias("file_fault"),
        F.max("stop").over(file_window).alias("file_good_bytes"),
    )


def _measure_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [row | _measure(**row) for row in batch.to_pylist()],
            _RANGE_STATS_ARROW_SCHEMA,
        )


def _measure(
    path: str, size_bytes: int, low: int, high: int, start: int | None
) -> dict:
    """Count the records that begin in `[start, high)` and find the end offset of the last one."""
    n_records, n_bytes, fault = 0, 0, None
    try:
        start = _guess_boundary(path, low) if start is None else start
        if start < high:
            block = Block(
                files.read(path, start, min(high + _LOOKBACK_BYTES, size_bytes) - start)
            )
            bounds, _ = block.frame(0, block.size)
            n_records = min(bisect.bisect_left(bounds, high - start), len(bounds) - 1)
            n_bytes = bounds[n_records]
        if start + n_bytes < high:
            n_bytes = _find_record_end(path, start + n_bytes, size_bytes) - start
            n_records += 1
    except DecodeError as decode_error:
        fault = str(decode_error)
    except NON_RETRYABLE_ERRORS as error:
        start, fault = low if start is None else start, error_to_fault(error)
    return {
        "start": start,
        "stop": start + n_bytes,
        "n_records": n_records,
        "fault": fault,
    }


def _find_record_end(path: str, offset: int, size_bytes: int) -> int:
    """Return a record's end offset, reading in bounded windows regardless of its declared length."""
    pending = 1
    while pending:
        block = Block(files.read(path, offset, min(_WINDOW_BYTES, size_bytes - offset)))
        bounds, fault = block.frame(0, block.size)
        if n_complete := min(pending, len(bounds) - 1):
            offset = offset + bounds[n_complete]
            pending = pending - n_complete
            continue
        length, n_children = (int(values[0]) for values in block.step(np.array([0])))
        if fault != "truncated" or offset + length > size_bytes:
            raise DecodeError(fault or "truncated")
        if KIND[block.bytes[0]] == STRING:
            _validate_utf8(
                path, offset + 1 + int(WIDTH[block.bytes[0]]), offset + length
            )
        offset = offset + length
        pending = pending + n_children - 1
    return offset


def _validate_utf8(path: str, start: int, stop: int) -> None:
    decoder = codecs.getincrementaldecoder("utf-8")()
    try:
        for offset in range(start, stop, _WINDOW_BYTES):
            decoder.decode(
                files.read(path, offset, min(_WINDOW_BYTES, stop - offset)),
                final=offset + _WINDOW_BYTES >= stop,
            )
    except UnicodeDecodeError:
        raise DecodeError("invalid") from None


def _guess_boundary(path: str, low: int) -> int:
    """Guess the first record boundary at or after `low`.

    Parsing from an arbitrary byte soon resynchronizes with the record boundaries, so start before `low`.
    """
    window_start = max(0, low - _LOOKBACK_BYTES)
    block = Block(files.read(path, window_start, 2 * _LOOKBACK_BYTES))
    target = low - window_start
    offset = 0
    while offset < target:
        bounds, _ = block.frame(offset, block.size)
        if bounds[-1] >= target:
            return window_start + bounds[bisect.bisect_left(bounds, target)]
        offset = bounds[-1] + 1
    return low
