"""Order each group's rows pseudo-randomly and compute prefix sums without sending a whole group to one task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    monotonically_increasing_id,
    shiftright,
    zeroifnull,
)

from plimsoll.operators.slices import slice_count
from plimsoll.workspace import materialize

_MAX_REPEATED = 1024


def materialize_with_salted_keys(df: DataFrame) -> DataFrame:
    """Materialize rows whose bigint `key` is a content hash, and salt the keys of duplicate rows.

    Unique rows keep their keys, so their results do not depend on how the input is partitioned.
    The most frequent duplicates are salted with their position in the input. Any other set of
    identical rows makes up less than 0.1% of the table and keeps a shared key.
    """
    materialized = materialize(df.withColumn("place", monotonically_increasing_id()))
    hot_keys = (
        materialized.groupBy("key")
        .count()
        .filter("count > 1")
        .orderBy(desc("count"), "key")
        .take(_MAX_REPEATED)
    )
    if hot_keys:
        key_literals = ", ".join(f"{row.key}L" for row in hot_keys)
        materialized = materialized.withColumn(
            "key", expr(f"IF(key IN ({key_literals}), xxhash64(key, place), key)")
        )
    return materialized.drop("place")


def with_prefix_sum(
    df: DataFrame, group_col: str, weight: Column, output_col: str, *tie_breakers: str
) -> DataFrame:
    """Add `output_col`, the exclusive prefix sum of `weight` in `key` order within each non-null `group_col`.

    Keys are hashes, so their leading bits split a group into even ranges without sampling.
    Tasks sort only within ranges, and each range's starting offset comes from a separate aggregation.
    """
    n_bits = slice_count(df.sparkSession).bit_length()
    with_ranges = df.withColumn("key_range", shiftright("key", 64 - n_bits))
    preceding_ranges = (
        Window.partitionBy(group_col)
        .orderBy("key_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    range_starts = (
        with_ranges.groupBy(group_col, "key_range")
        .agg(F.sum(weight).alias("total"))
        .select(
            group_col,
            "key_range",
            zeroifnull(F.sum("total").over(preceding_ranges)).alias("range_start"),
        )
    )
    range_window = Window.partitionBy(group_col, "key_range").orderBy(
        "key", *tie_breakers
    )
    preceding_rows = range_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_sum = col("range_start") + zeroifnull(F.sum(weight).over(preceding_rows))
    return (
        with_ranges.join(range_starts, [group_col, "key_range"])
        .withColumn(output_col, prefix_sum)
        .drop("key_range", "range_start")
    )
