"""Null-safe joins, in which null keys match each other.

Null-safe keys also make Spark reshuffle both sides, even if one was just grouped by the same
columns. Adaptive query execution (AQE) needs that shuffle to split a hot key across tasks. A side is
broadcast only after its size has been checked, by Spark or by this module.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from plimsoll.settings import MAX_BROADCAST_BYTES, overriding
from plimsoll.workspace import materialize_with_metrics

# Approximate hash table overhead per row, excluding the row's values.
_ROW_OVERHEAD_BYTES = 64


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Add the non-key columns of `lookup_df` to `df` using a null-safe join on `keys`."""
    key_aliases = {key: f"_key_{index}" for index, key in enumerate(keys)}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def skew_safe_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "left",
) -> DataFrame:
    """Run a `lookup_join` that handles skewed keys, even without AQE.

    The lookup table is materialized and measured, then broadcast if it is small enough. Otherwise,
    a key whose rows would fill several shuffle partitions is salted into that many buckets by hashing
    `row_id`, and its lookup row is replicated for each salt.
    """
    spark = df.sparkSession
    row_bytes = octet_length(to_json(struct("*"))) + _ROW_OVERHEAD_BYTES
    lookup_df, metrics = materialize_with_metrics(
        lookup_df, n_bytes=zeroifnull(F.sum(row_bytes))
    )
    if metrics["n_bytes"] <= MAX_BROADCAST_BYTES.get(spark):
        return lookup_join(df, broadcast(lookup_df), keys, how)

    counts, metrics = materialize_with_metrics(
        df.groupBy(*keys).agg(count("*").alias("_n")), n_rows=F.sum("_n")
    )
    rows_per_partition = (metrics["n_rows"] or 1) / int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    # Safe to broadcast: there are fewer hot keys than shuffle partitions.
    hot_keys = broadcast(
        counts.withColumn("_n", ceil(col("_n") / rows_per_partition)).filter("_n > 1")
    )
    n_salts = coalesce("_n", lit(1))
    salted = lookup_join(df, hot_keys, keys).withColumn(
        "_salt", pmod(xxhash64(row_id), n_salts)
    )
    replicated = lookup_join(lookup_df, hot_keys, keys).withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return lookup_join(
        salted.drop("_n"), replicated.drop("_n").hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def matching(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys occur in `other_df`, using a null-safe left semi join."""
    return lookup_join(df, other_df.select(*keys).distinct(), keys, "left_semi")


def anti_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys do not occur in `other_df`, using a null-safe left anti join."""
    return lookup_join(df, other_df.select(*keys).distinct(), keys, "left_anti")


def adaptive_broadcasts_only(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that applies the session's broadcast threshold only to AQE runtime sizes.

    Spark's static estimates are based on file size. They ignore compression and the rows added by
    `explode`, so a join side can be a hundred times larger than estimated.
    """
    static_key = "spark.sql.autoBroadcastJoinThreshold"
    adaptive_key = "spark.sql.adaptive.autoBroadcastJoinThreshold"
    return overriding(
        spark,
        {
            adaptive_key: spark.conf.get(adaptive_key, None)
            or spark.conf.get(static_key),
            static_key: "-1",
        },
    )
