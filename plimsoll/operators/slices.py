"""Parallelize ordered window functions over skewed groups or an entire table.

A regular window processes each group in one task, and one vessel id can account for a third of a feed.
`Slices` range-partitions such groups into slices of roughly equal size, so that a window can run per
slice. The number of boundaries scales with the partition count rather than the data volume.

Sampling only determines where the boundaries fall. Results are exact and independent of the sample.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    from_json,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StructType

from plimsoll.functions.columns import with_pushdown_barrier
from plimsoll.operators.joins import lookup_join
from plimsoll.settings import MIN_SLICE_ROWS
from plimsoll.workspace import materialize_with_metrics

SLICE_COLUMN = "_slice"

_SAMPLES_PER_SLICE = 16
_SLICES_PER_PARTITION = 8
_SLICE_COUNT_CAP = 8192


@dataclass(frozen=True)
class Slices:
    """Slice boundaries for rows grouped by `keys` and sorted ascending by `order`, nulls first.

    Each boundary in `cuts` holds the `keys` and `order` values of a slice's first row. `large_groups` holds the
    hashes of the groups that are split. `n_tasks` is the number of tasks needed, if planned with `rows_per_task`.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cut_type: StructType
    cuts: list[dict]
    large_groups: list[int]
    n_tasks: int = 1

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        identity: Sequence[str] = (),
        n_rows: int | None = None,
        rows_per_task: int | None = None,
    ) -> "Slices":
        """Find the large groups and compute their slice boundaries.

        Rows that tie on `order` stay in one slice, so it should be unique within a group. If some source
        columns are unique on their own, pass them as `identity` to sample directly at the scan, before
        any columns are derived. Sampling is skipped if `n_rows` is given and small.
        With `rows_per_task`, slices are small enough for `spread` to give each task about that many rows.
        """
        boundary_schema = StructType(
            [df.schema[name] for name in (*keys, *order)]
        ).toNullable()
        is_small = n_rows is not None and n_rows < 2 * MIN_SLICE_ROWS.get(
            df.sparkSession
        )
        identity = identity or boundary_schema.names
        groups, n_tasks = (
            ([], 1)
            if is_small
            else _compute_slice_boundaries(df, keys, order, identity, rows_per_task)
        )
        boundaries = [bound for group in groups for bound in json.loads(group.cuts)]
        return cls(
            keys,
            order,
            boundary_schema,
            boundaries,
            [group.hash for group in groups],
            n_tasks,
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add `SLICE_COLUMN`: the number of boundaries at or before the row, or 0 outside the large groups."""
        slice_id = col(SLICE_COLUMN)
        sort_key = col("_point")
        sliced = df.withColumns(
            {
                SLICE_COLUMN: when(self.in_large_group, 0),
                "_point": struct(*self.cut_type.names),
            }
        )
        # Binary search with one projection per step, so it stays within whole-stage codegen.
        for bit in reversed(range(len(self.cuts).bit_length())):
            candidate = slice_id + (1 << bit)
            sliced = sliced.withColumn(
                SLICE_COLUMN,
                when(self.cut(candidate - 1) <= sort_key, candidate).otherwise(
                    slice_id
                ),
            )
        return sliced.drop("_point").withColumn(
            SLICE_COLUMN, with_pushdown_barrier(zeroifnull(slice_id))
        )

    def spread(self, sliced: DataFrame) -> DataFrame:
        """Repartition by `keys` and `SLICE_COLUMN` into at least `n_tasks` partitions, which a window can reuse.

        Adaptive query execution never adds partitions for a window, and coalesces them by compressed size.
        """
        if self.n_tasks == 1:
            return sliced
        return sliced.repartition(
            _partition_count(sliced.sparkSession, self.n_tasks),
            *self.keys,
            SLICE_COLUMN,
        )

    def store_subset(self, df: DataFrame) -> tuple[DataFrame, "Slices"]:
        """Materialize a subset of the planned rows and return it with slices limited to the boundary rows it contains."""
        sort_key = struct(*self.cut_type.names)
        flagged = self.assign(df).withColumn(
            "_cut", when(self.cut(col(SLICE_COLUMN) - 1) == sort_key, to_json(sort_key))
        )
        materialized, metrics = materialize_with_metrics(
            flagged.drop(SLICE_COLUMN), cuts=collect_set("_cut")
        )
        return materialized.drop("_cut"), replace(
            self, cuts=[json.loads(bound) for bound in metrics["cuts"]]
        )

    def cut(self, slice_id: Column) -> Column:
        """Return the upper boundary of the given slice, or null if there is none."""
        return get(self._sorted_cuts, slice_id)

    @cached_property
    def in_large_group(self) -> Column:
        """True for rows in a group that is split into slices."""
        return _group_hash(self.keys).isin(self.large_groups)

    def listed(self, spark: SparkSession) -> DataFrame:
        """Return the `keys` and `SLICE_COLUMN` of the slices on both sides of every boundary."""
        boundaries = spark.range(1, numPartitions=1).select(
            posexplode(self._sorted_cuts).alias("number", "cut")
        )
        return boundaries.selectExpr(
            "cut.*", f"explode(array(number, number + 1)) AS {SLICE_COLUMN}"
        ).drop(*self.order)

    def number(
        self,
        df: DataFrame,
        index_col: str,
        size_col: str | None = None,
        weight: Column | None = None,
    ) -> DataFrame:
        """Add `SLICE_COLUMN`, the zero-based row number per group as `index_col`, and the group size as `size_col`.

        If `weight` is given, each row counts that many times.
        """
        df = self.assign(df)
        slice_window = Window.partitionBy(*self.keys, SLICE_COLUMN)
        cumulative_window = slice_window.orderBy(*self.order).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        weight = lit(1) if weight is None else weight
        slice_exprs = {index_col: F.sum(weight).over(cumulative_window) - weight} | (
            {size_col: F.sum(weight).over(slice_window)} if size_col else {}
        )
        if not self.cuts:
            return df.withColumns(slice_exprs)

        # `counts` has one row per boundary plus one per large group, so it is safe to sort and broadcast.
        # The always-true key avoids Spark's warning about an unpartitioned window.
        group_window = Window.partitionBy(*self.keys, col(SLICE_COLUMN) >= 0)
        preceding_window = group_window.orderBy(SLICE_COLUMN).rowsBetween(
            Window.unboundedPreceding, -1
        )
        counts = (
            df.filter(self.in_large_group)
            .groupBy(*self.keys, SLICE_COLUMN)
            .agg(F.sum(weight).alias("_count"))
            .withColumns(
                {
                    "_before": F.sum("_count").over(preceding_window),
                    "_total": F.sum("_count").over(group_window),
                }
            )
        )
        group_exprs = {index_col: col(index_col) + zeroifnull("_before")} | (
            {size_col: coalesce("_total", size_col)} if size_col else {}
        )
        numbered = lookup_join(
            df.withColumns(slice_exprs), broadcast(counts), [*self.keys, SLICE_COLUMN]
        )
        return numbered.withColumns(group_exprs).drop("_count", "_before", "_total")

    @cached_property
    def _sorted_cuts(self) -> Column:
        return sort_array(
            from_json(lit(json.dumps(self.cuts)), ArrayType(self.cut_type))
        )


def slice_count(spark: SparkSession, n_tasks: int = 1) -> int:
    """Return the number of slices for a large table: several per shuffle partition, so that hashing balances them."""
    n_partitions = _partition_count(spark, n_tasks)
    return min(
        _SLICES_PER_PARTITION * n_partitions, max(n_partitions, _SLICE_COUNT_CAP)
    )


def in_sample(spark: SparkSession, identity: Sequence[str]) -> Column:
    """Return the sampling predicate of `Slices.plan`. The matching rows can replace the full table for planning."""
    min_slice_rows = MIN_SLICE_ROWS.get(spark)
    return (
        xxhash64(*identity)
        <= 2**64 * min(_SAMPLES_PER_SLICE, min_slice_rows) // min_slice_rows - 2**63 - 1
    )


def _partition_count(spark: SparkSession, n_tasks: int) -> int:
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_tasks)


def _group_hash(keys: Sequence[str]) -> Column:
    return xxhash64(lit(0), *keys)


def _compute_slice_boundaries(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    identity: Sequence[str],
    rows_per_task: int | None,
) -> tuple[list, int]:
    """Return the `hash` and JSON boundaries (`cuts`) of each group filling at least two slices, and the task count."""
    spark = df.sparkSession
    min_slice_rows = MIN_SLICE_ROWS.get(spark)
    stride = min(_SAMPLES_PER_SLICE, min_slice_rows)
    sample = df.filter(in_sample(spark, identity)).select(*keys, *order).persist()
    try:
        n_sampled = sample.count()
        if n_sampled < 2 * stride:
            return [], 1
        n_tasks = (
            math.ceil(n_sampled * min_slice_rows / stride / rows_per_task)
            if rows_per_task
            else 1
        )
        boundaries = F.filter("points", lambda _, idx: (idx > 0) & (idx % stride == 0))
        groups = (
            sample.sample(
                min(1.0, stride * slice_count(spark, n_tasks) / n_sampled), seed=0
            )
            .groupBy(*keys)
            .agg(sort_array(collect_list(struct(*keys, *order))).alias("points"))
            .filter(size("points") >= 2 * stride)
            .select(_group_hash(keys).alias("hash"), to_json(boundaries).alias("cuts"))
            .collect()
        )
        return groups, n_tasks
    finally:
        sample.unpersist()
