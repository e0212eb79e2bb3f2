"""Filter and transform sparse messages.

A message DataFrame has a typed column per field, plus `nil_keys`, which lists the fields sent with a
nil value. A field is present if it is non-null or listed in `nil_keys`, and absent otherwise.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    col,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from plimsoll.functions.columns import ColumnOrName, named, quoted
from plimsoll.functions.fields import has_keys
from plimsoll.functions.time import extract_date_string
from plimsoll.schema import DRAUGHT_COLUMNS

# Required keys for common message filters.
IDENTIFIED_KEYS = ("mmsi",)
DRAUGHT_KEYS = ("draught",)
DRAUGHT_REPORT_KEYS = ("mmsi", "draught")
POSITION_KEYS = ("lat", "lon", "timestamp")


def with_nil_keys(messages: DataFrame) -> DataFrame:
    """Add an empty `nil_keys` column if it is missing, so that null fields are treated as absent."""
    if "nil_keys" in messages.columns:
        return messages
    return messages.withColumn("nil_keys", array().cast("array<string>"))


def filter_has_keys(messages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the messages in which all `keys` are present, regardless of their values."""
    return with_nil_keys(messages).filter(has_keys(*keys))


def label_subsets(messages: DataFrame, subsets: dict[str, Sequence[str]]) -> DataFrame:
    """Return one row per message and `subset` whose keys are all present, with `has_nil` set if any is nil."""

    def build_membership(name: str, keys: Sequence[str]) -> Column:
        has_nil = reduce(or_, map(isnull, keys), lit(False))
        return struct(
            *named(subset=lit(name), _member=has_keys(*keys), has_nil=has_nil)
        )

    memberships = array(
        *(build_membership(name, keys) for name, keys in subsets.items())
    )
    return (
        with_nil_keys(messages)
        .select("*", inline(memberships))
        .filter("_member")
        .drop("_member")
    )


def get_field(name: str, default=None) -> Column:
    """Return a field's value, or `default` where the key is absent. Nil values remain null."""
    return when(has_keys(name), col(quoted(name))).otherwise(default)


def set_field(messages: DataFrame, name: str, value) -> DataFrame:
    """Add or replace a field with a column or constant. Nulls are recorded as nil, so the field is always present."""
    other_nil_keys = array_remove("nil_keys", name)
    nil_keys = when(isnull(quoted(name)), array_append(other_nil_keys, name)).otherwise(
        other_nil_keys
    )
    return (
        with_nil_keys(messages)
        .withColumn(name, lit(value))
        .withColumn("nil_keys", nil_keys)
    )


def fill_default(messages: DataFrame, name: str, default) -> DataFrame:
    """Set a field to `default` where it is absent, and flag those messages as `defaulted`."""
    flagged = with_nil_keys(messages).withColumn("defaulted", ~has_keys(name))
    return set_field(flagged, name, get_field(name, default))


def as_draught_rows(messages: DataFrame, *leading: ColumnOrName) -> DataFrame:
    """Conform messages to the draught table schema, with the `leading` columns first.

    Missing fields and values that cannot be cast to the target type become null.
    """
    missing_columns = {
        name: lit(None) for name in DRAUGHT_COLUMNS if name not in messages.columns
    }
    padded = messages.withColumns(missing_columns).withColumn(
        "date", extract_date_string(col("timestamp").cast("string"))
    )
    source_types = dict(padded.dtypes)
    cast_columns = [
        name if source_types[name] == dtype else col(name).try_cast(dtype).alias(name)
        for name, dtype in DRAUGHT_COLUMNS.items()
    ]
    return padded.select(*leading, *cast_columns)


def concat(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates.

    Each column takes its type from the first DataFrame that has it. Missing columns are filled with null.
    """
    types = {name: dtype for df in reversed(dfs) for name, dtype in df.dtypes}

    def align_schema(df: DataFrame) -> DataFrame:
        casts = {
            name: col(quoted(name)).cast(types[name])
            for name, dtype in df.dtypes
            if dtype != types[name]
        }
        return (with_nil_keys(df) if "nil_keys" in types else df).withColumns(casts)

    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        map(align_schema, dfs),
    )


def profile_stages(
    messages: DataFrame, stages: dict[str, Sequence[str]], shard_col: str
) -> DataFrame:
    """Return the remaining row and shard counts and the largest shard size after each stage's required-key filter."""
    counts = [
        struct(*named(stage=lit(name), n=count_if(has_keys(*keys))))
        for name, keys in stages.items()
    ]
    per_shard = (
        with_nil_keys(messages)
        .groupBy(shard_col)
        .agg(array(*counts).alias("counts"))
        .select(inline("counts"))
    )
    # Ensure every stage has an output row, even if there are no messages.
    stage_names = messages.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(stages))).alias("stage")
    )
    n = col("n")
    return (
        per_shard.unionByName(stage_names, allowMissingColumns=True)
        .groupBy("stage")
        .agg(
            zeroifnull(F.sum(n)).alias("n_rows"),
            count_if(n > 0).alias("n_shards"),
            count_if(n == 0).alias("n_emptied"),
            zeroifnull(F.max(n)).alias("max_shard_rows"),
        )
    )
