"""Index, zip, merge, shard and group DataFrame rows.

Every `order_by` is a list of columns, sorted ascending with nulls first, that must uniquely identify each row.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    flatten,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
)

from plimsoll.functions.columns import ColumnOrName, as_column, floor_div
from plimsoll.operators.slices import SLICE_COLUMN, Slices
from plimsoll.workspace import materialize_with_count


def count_rows(df: DataFrame) -> DataFrame:
    """Return the row count as a single-row DataFrame with an `n_rows` column."""
    return df.agg(count("*").alias("n_rows"))


def zip_with_index(
    df: DataFrame,
    order_by: Sequence[str],
    index_col: str = "idx",
    n_rows: int | None = None,
) -> DataFrame:
    """Add a consecutive, zero-based row index.

    Tasks are best balanced when the last `order_by` column is an id. Passing `n_rows` can save a scan.
    """
    return (
        Slices.plan(df, [], order_by, identity=order_by[-1:], n_rows=n_rows)
        .number(df, index_col)
        .drop(SLICE_COLUMN)
    )


def zip_by_position(
    left: DataFrame,
    left_order_by: Sequence[str],
    right: DataFrame,
    right_order_by: Sequence[str],
) -> DataFrame:
    """Inner join two DataFrames on their row index, `idx`."""
    return zip_with_index(left, left_order_by).join(
        zip_with_index(right, right_order_by), "idx"
    )


def take_first(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Return the first `n` rows with their `position`. Each task keeps only its local top `n`."""
    sortable_row = struct(struct(*order_by).alias("rank"), struct("*").alias("row"))
    return (
        df.orderBy(*order_by)
        .limit(n)
        .agg(sort_array(collect_list(sortable_row)).alias("first"))
        .select(posexplode("first.row").alias("position", "row"))
        .select("position", "row.*")
    )


def sort_shards(
    df: DataFrame, shard_col: str, key: ColumnOrName, input_order: Sequence[str]
) -> DataFrame:
    """Add each row's `position` within its shard, sorted by `key` with ties broken by `input_order`."""
    keyed = df.withColumn("_sort_key", as_column(key))
    slices = Slices.plan(
        keyed, [shard_col], ["_sort_key", *input_order], identity=input_order
    )
    return slices.number(keyed, "position").drop("_sort_key", SLICE_COLUMN)


def merge_sorted(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    within_side: Sequence[str] = (),
) -> DataFrame:
    """Merge two DataFrames into a single sort order, adding `position` and `side`.

    For equal `keys`, left rows come first and each side is ordered by `within_side`. Duplicate rows
    are allowed. The inputs need not be presorted, since Spark sorts once regardless.
    """
    unioned = left.selectExpr("'left' AS side", "*").unionByName(
        right.selectExpr("'right' AS side", "*")
    )
    # A materialized id breaks ties between duplicates, so that long runs of identical rows can be sliced too.
    df, n_rows = materialize_with_count(
        unioned.withColumn("_copy", monotonically_increasing_id())
    )
    merged = zip_with_index(
        df, [*keys, "side", *within_side, "_copy"], "position", n_rows
    )
    return merged.select("position", *unioned.columns)


def from_list(spark: SparkSession, values: Sequence) -> DataFrame:
    """Create a DataFrame from a local list, with each `value` and its list index as `row_id`."""
    array = pa.array(values)
    typed_array = array.cast(pa.string()) if pa.types.is_null(array.type) else array
    return spark.createDataFrame(
        pa.table(
            {"row_id": pa.array(range(len(values)), pa.int64()), "value": typed_array}
        )
    )


def from_sequence(
    sequence: DataFrame | Sequence,
    order_by: Sequence[str] = ("row_id",),
    shard_size: int | None = None,
    shard_count: int | None = None,
) -> DataFrame:
    """Split a DataFrame or a local list into contiguous, evenly sized shards.

    Adds `shard_by_size` if `shard_size` is given and `shard_by_count` if `shard_count` is given.
    """
    shard_args = [arg for arg in (shard_size, shard_count) if arg is not None]
    if not shard_args or min(shard_args) < 1:
        raise ValueError("Give a positive shard_size or shard_count.")
    df = (
        sequence
        if isinstance(sequence, DataFrame)
        else from_list(SparkSession.active(), sequence)
    )
    shard_cols = {}
    if shard_size:
        shard_cols["shard_by_size"] = floor_div("_place", shard_size)
    if shard_count:
        shard_cols["shard_by_count"] = floor_div(
            "_place", floor_div(col("_length") + (shard_count - 1), shard_count)
        )
    indexed = Slices.plan(df, [], order_by).number(df, "_place", "_length")
    return indexed.withColumns(shard_cols).drop("_place", "_length", SLICE_COLUMN)


def group_collect(
    df: DataFrame,
    key: ColumnOrName,
    order_by: Sequence[str],
    columns: Sequence[str],
    chunk_size: int = 1000,
) -> DataFrame:
    """Collect each group's rows, in order, into arrays of at most `chunk_size` structs.

    Returns `key`, `chunk_no`, `group_size` and `members`. Null keys form their own group.
    """
    if chunk_size < 1:
        raise ValueError("chunk_size must be positive.")
    keyed = df.withColumn("_group", as_column(key))
    indexed_member = struct("_place", struct(*columns).alias("member"))
    return (
        Slices.plan(keyed, ["_group"], order_by, identity=order_by)
        .number(keyed, "_place", "group_size")
        .groupBy(
            col("_group").alias("key"),
            floor_div("_place", chunk_size).alias("chunk_no"),
            "group_size",
        )
        .agg(sort_array(collect_list(indexed_member))["member"].alias("members"))
    )


def glom(
    df: DataFrame, shard_col: str, order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Aggregate each shard into one row with `n_elements` and an ordered `elements` array, including nulls.

    Large shards are sorted in slices, but each output row must still fit in memory. Use
    `group_collect` if that is not guaranteed.
    """
    sortable_element = struct(
        struct(*order_by).alias("rank"), col(value_col).alias("element")
    )
    return (
        Slices.plan(df, [shard_col], order_by)
        .assign(df)
        .groupBy(shard_col, SLICE_COLUMN)
        .agg(sort_array(collect_list(sortable_element))["element"].alias("piece"))
        .groupBy(shard_col)
        .agg(
            F.sum(size("piece")).alias("n_elements"),
            flatten(
                sort_array(collect_list(struct(SLICE_COLUMN, "piece")))["piece"]
            ).alias("elements"),
        )
    )
