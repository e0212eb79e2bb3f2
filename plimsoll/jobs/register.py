"""Maintain a register of each vessel's latest known particulars.

Every value is stored with its event time and source precedence. Merging takes the maximum,
so it is idempotent and order-independent.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from plimsoll.functions.columns import with_pushdown_barrier, named
from plimsoll.functions.fields import is_positive_finite
from plimsoll.functions.time import parse_timestamp
from plimsoll.sources.store import StoredTable

PARTICULARS = {"ship_type": "int", "length": "float", "draught": "float"}


def update_register(reports: DataFrame, folder: str, precedence: int = 0) -> None:
    """Upsert reports into the register. Ties on event time go to the higher `precedence`."""
    sent_at = col("sent_at")

    def to_ranked_value(name: str, data_type: str) -> Column:
        ranked = struct(
            sent_at, *named(precedence=lit(precedence), value=col(name).cast(data_type))
        )
        return when(is_positive_finite(name), ranked).alias(name)

    def aggregate_by_vessel(entries: DataFrame) -> DataFrame:
        latest_aggs = (F.max(name).alias(name) for name in ("last_seen", *PARTICULARS))
        return entries.groupBy("mmsi").agg(
            F.min("first_seen").alias("first_seen"), *latest_aggs
        )

    entries = (
        reports.withColumn("sent_at", with_pushdown_barrier(parse_timestamp()))
        .filter("mmsi IS NOT NULL AND sent_at IS NOT NULL")
        .select(
            "mmsi",
            *named(first_seen=sent_at, last_seen=sent_at),
            *map(to_ranked_value, PARTICULARS, PARTICULARS.values()),
        )
    )
    register = StoredTable(reports.sparkSession, folder)
    register.merge(
        aggregate_by_vessel(entries),
        lambda existing, new: aggregate_by_vessel(existing.unionByName(new)),
    )


def read_register(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per vessel with its `first_seen` and `last_seen` times and its particulars."""
    values = (col(f"{name}.value").alias(name) for name in PARTICULARS)
    return (
        StoredTable(spark, folder)
        .read()
        .select("mmsi", "first_seen", "last_seen", *values)
    )
