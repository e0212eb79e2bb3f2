"""Compute exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    posexplode,
    when,
)

from plimsoll.operators.slices import Slices
from plimsoll.workspace import materialize_with_count


def tally(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the count `n` and an `is_median` flag for each distinct value in each group.

    Uses the lower median of the non-null values. Spark's built-in exact percentile would hold a
    group's values in one task's memory, so they are counted and then ranked in slices instead.
    """
    counts, n_rows = materialize_with_count(
        df.groupBy(*keys, value_col).agg(count("*").alias("n"))
    )
    weight = when(isnull(value_col), 0).otherwise(col("n"))
    ranked = Slices.plan(counts, keys, [value_col], n_rows=n_rows).number(
        counts, "n_below", "n_all", weight
    )
    is_median = isnotnull(value_col) & expr(
        "(n_all - 1) DIV 2 BETWEEN n_below AND n_below + n - 1"
    )
    return ranked.select(*keys, value_col, "n", is_median.alias("is_median"))


def compute_lower_medians(
    df: DataFrame, keys: Sequence[str], **measures: Column
) -> DataFrame:
    """Return one row per group with the lower median of each measure, as a double.

    Nulls are ignored, and groups with no non-null value in any measure are omitted.
    """
    values = array(*(measure.cast("double") for measure in measures.values()))
    unpivoted = df.select(*keys, posexplode(values).alias("_measure", "_value")).filter(
        "_value IS NOT NULL"
    )
    measure_index = col("_measure")
    value = col("_value")
    return (
        tally(unpivoted, [*keys, "_measure"], "_value")
        .filter("is_median")
        .groupBy(*keys)
        .agg(
            *(
                F.max(when(measure_index == index, value)).alias(name)
                for index, name in enumerate(measures)
            )
        )
    )
