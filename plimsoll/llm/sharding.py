"""Partition rows into shards of equal byte size, using a k-d tree to co-locate rows with similar metadata.

Each level of the tree splits every node along its widest dimension. The weighted medians of all
nodes are computed together by refining a histogram over a few scans of a materialized table. This
requires no sort of the data and collects only one row per node. Only built-in Spark functions
are used.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    floor,
    from_json,
    get,
    lit,
    max_by,
    pmod,
    shiftleft,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from plimsoll.functions.columns import with_pushdown_barrier, named, quoted
from plimsoll.llm.frames import restore_columns, stash_columns
from plimsoll.llm.ordering import materialize_with_salted_keys, with_prefix_sum
from plimsoll.sources import files

# A position along a dimension is a coordinate of this many bits, followed by the same number of tie-breaking bits.
_POSITION_BITS = 31
_N_BINS = 2048
# A median search converges once the median's bin holds at most this fraction of one shard's bytes.
_TOLERANCE = 0.001


@dataclass
class _MedianSearchRange:
    """The range of positions along `axis` that contains a node's median, `missing` bytes from the range's start."""

    axis: int = 0
    low: int = 0
    step: int = 0
    missing: float = 0.0


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    size: Column,
    *,
    target_bytes: int | None = None,
    n_shards: int | None = None,
) -> DataFrame:
    """Add `shard` and `slot`, the row's 0-based position in a random ordering of its shard.

    Specify either the target bytes per shard or the number of shards. A node that must produce an
    odd number of shards is split proportionally instead of at its median. Numeric `dimensions` are
    split by value, and others by a hash that keeps equal values together. Dimension widths are
    normalized to the range of the whole table.

    Null, NaN and infinite coordinates are treated as the minimum, and a null size as 0. Ties in a
    dimension are broken by a hash of `doc_id`, so hot values, duplicate documents and duplicate rows
    do not cause skew. Rows are never split, so some shards stay empty if a row is larger than a shard
    or there are too few rows. Empty input returns no rows.
    """
    if (
        (target_bytes is None) == (n_shards is None)
        or (target_bytes or n_shards or 0) < 1
        or not dimensions
    ):
        raise ValueError(
            "Give at least one dimension, and a positive number for either target_bytes or n_shards."
        )
    axes = [f"axis_{index}" for index in range(len(dimensions))]
    coordinates = {
        axis: _to_finite_double(df, name) for axis, name in zip(axes, dimensions)
    }
    key = xxhash64("doc_id", size, *coordinates.values())
    keyed_df = materialize_with_salted_keys(
        stash_columns(df, key=key, bytes=zeroifnull(size).cast("bigint"), **coordinates)
    )

    total_bytes, *bounds = keyed_df.agg(
        zeroifnull(F.sum("bytes")), *map(_axis_bounds, axes)
    ).first()
    n_shards = n_shards or max(1, math.ceil(total_bytes / target_bytes))
    positions = {
        axis: _quantize_position(axis, low or 0.0, high or 0.0)
        for axis, (low, high) in zip(axes, bounds)
    }
    sharded_df = keyed_df.withColumns(positions | {"shard": lit(0)})

    # Maps each node's id, which is the id of its first shard, to the number of shards it must produce.
    nodes = {0: n_shards}
    while nodes := {node_id: n for node_id, n in nodes.items() if n > 1}:
        searches = _find_medians(
            sharded_df, axes, nodes, _TOLERANCE * total_bytes / n_shards
        )
        splits = {
            node_id: {"axis": s.axis, "at": s.low, "n_left": nodes[node_id] // 2}
            for node_id, s in searches.items()
        }
        split = _lookup_by_node(splits, "axis int, at bigint, n_left int")
        shard_offset = when(
            array(*axes)[split["axis"]] >= split["at"], split["n_left"]
        ).otherwise(0)
        sharded_df = sharded_df.withColumn(
            "shard", with_pushdown_barrier(col("shard") + shard_offset)
        )
        nodes = dict(
            child
            for node_id, n in nodes.items()
            for child in ((node_id, n // 2), (node_id + n // 2, n - n // 2))
        )
    return restore_columns(
        with_prefix_sum(sharded_df, "shard", lit(1), "slot"), df, "shard", "slot"
    )


def write_shards(sharded_df: DataFrame, output_path: str) -> None:
    """Write each shard as one Parquet file sorted by `slot`, in `shard=N` under a new directory."""
    sorted_df = sharded_df.repartition("shard").sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(files.qualify_path(output_path))


def _to_finite_double(df: DataFrame, column_name: str) -> Column:
    value = col(quoted(column_name))
    if not isinstance(df.select(value).schema[0].dataType, NumericType):
        return when(value.isNotNull(), xxhash64(value).cast("double"))
    return when(F.abs(value.cast("double")) < math.inf, value.cast("double"))


def _axis_bounds(axis: str) -> Column:
    return array(F.min(axis), F.max(axis))


def _quantize_position(axis: str, low: float, high: float) -> Column:
    # Halve before subtracting so that the difference of two doubles cannot overflow.
    normalized = zeroifnull(
        try_divide(col(axis) / 2 - low / 2, lit(high / 2 - low / 2))
    )
    return shiftleft(
        floor(normalized * (2**_POSITION_BITS - 1)), _POSITION_BITS
    ) + pmod("key", lit(2**_POSITION_BITS))


def _lookup_by_node(entries: dict[int, dict], fields: str) -> Column:
    """Look up the entry for each row's node, or null, in an array literal with at most one entry per shard."""
    lookup = [entries.get(node_id) for node_id in range(max(entries, default=0) + 1)]
    return get(
        from_json(lit(json.dumps(lookup)), f"array<struct<{fields}>>"), col("shard")
    )


def _find_medians(
    sharded_df: DataFrame, axes: list[str], nodes: dict[int, int], tolerance: float
) -> dict[int, _MedianSearchRange]:
    """Find each non-empty node's widest axis and the split position (`low`) at which its right child starts."""
    searches = {}
    for node_id, total_bytes, *bounds in (
        sharded_df.groupBy("shard")
        .agg(F.sum("bytes"), *map(_axis_bounds, axes))
        .collect()
    ):
        if node_id in nodes:
            widths = [high - low for low, high in bounds]
            axis = widths.index(max(widths))
            left_bytes = total_bytes * (nodes[node_id] // 2) / nodes[node_id]
            searches[node_id] = _MedianSearchRange(
                axis, bounds[axis][0], widths[axis] // _N_BINS + 1, left_bytes
            )

    pending = dict(searches)
    while pending:
        for node_id, low, high, n_bytes, remaining_bytes in _find_median_bins(
            sharded_df, axes, pending
        ).collect():
            search = pending[node_id]
            search.low, search.step, search.missing = (
                low,
                (high - low) // _N_BINS + 1,
                remaining_bytes,
            )
            if low == high or n_bytes <= tolerance:
                search.low = high + 1 if 2 * remaining_bytes > n_bytes else low
                del pending[node_id]
    return searches


def _find_median_bins(
    sharded_df: DataFrame, axes: list[str], searches: dict[int, _MedianSearchRange]
) -> DataFrame:
    """Return each node's median bin: its min and max position, its size in bytes and the median's byte offset in it."""
    entries = {node_id: asdict(search) for node_id, search in searches.items()}
    search = _lookup_by_node(
        entries, "axis int, low bigint, step bigint, missing double"
    )
    preceding_bins = (
        Window.partitionBy("shard")
        .orderBy("bin")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sharded_df.select(
            "shard",
            "bytes",
            search.alias("search"),
            array(*axes)[search["axis"]].alias("position"),
        )
        .filter(
            f"position >= search.low AND position - search.low < {_N_BINS} * search.step"
        )
        .groupBy(
            "shard",
            "search.missing",
            expr("(position - search.low) DIV search.step").alias("bin"),
        )
        .agg(
            *named(low=F.min("position"), high=F.max("position"), bytes=F.sum("bytes"))
        )
        .withColumn(
            "missing", col("missing") - zeroifnull(F.sum("bytes").over(preceding_bins))
        )
        .filter("missing >= 0")
        .groupBy("shard")
        .agg(*(max_by(name, "bin") for name in ("low", "high", "bytes", "missing")))
    )
