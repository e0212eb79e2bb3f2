"""Feed statistics built from small, mergeable partial aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from plimsoll.functions.fields import is_positive_finite
from plimsoll.functions.time import to_utc_date

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_vessel_sketches(messages: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Return the message count and a HyperLogLog sketch of vessel ids per receiver and day received."""
    # The sketch ignores empty strings, which count as ids here, so hash the id first.
    sketch = hll_sketch_agg(xxhash64("mmsi"), precision_bits)
    return (
        messages.filter("mmsi IS NOT NULL AND device IS NOT NULL")
        .groupBy("device", to_utc_date("received_at").alias("day"))
        .agg(count("*").alias("n_messages"), sketch.alias("vessels"))
    )


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches from multiple batches into one per receiver and day."""
    aggregations = F.sum("n_messages").alias("n_messages"), hll_union_agg(
        "vessels"
    ).alias("vessels")
    return sketches.groupBy("device", "day").agg(*aggregations)


def estimate_distinct_vessels(sketches: DataFrame) -> DataFrame:
    """Estimate distinct vessels per receiver and day, per receiver, per day and overall. Null keys mark totals."""
    estimate = hll_sketch_estimate(hll_union_agg("vessels"))
    return (
        sketches.cube("device", "day")
        .agg(F.sum("n_messages").alias("n_messages"), estimate.alias("n_vessels"))
        .filter("n_messages > 0")
    )


def estimate_draught_quantiles(
    messages: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Return approximate `QUANTILES` of reported draught per ship type, with ranks accurate to `rank_error`."""
    quantiles = percentile_approx(
        "draught", list(QUANTILES.values()), round(1 / rank_error)
    )
    return (
        messages.filter(is_positive_finite("draught"))
        .groupBy("ship_type")
        .agg(
            count("*").alias("n_reports"),
            *(quantiles[idx].alias(name) for idx, name in enumerate(QUANTILES))
        )
    )


def find_busiest_vessels(
    messages: DataFrame, threshold_denominator: int = 5000
) -> DataFrame:
    """Return the vessel ids that account for at least `1 / threshold_denominator` of the messages with an id.

    The counts are exact. Each task sees so few distinct ids that its partial counts are no larger
    than a frequent-items sketch would be, and they are merged in parallel instead of in one task.
    """
    counts = (
        messages.filter("mmsi IS NOT NULL")
        .groupBy("mmsi")
        .agg(count("*").alias("n_messages"))
    )
    with_total = counts.withColumn("n_total", counts.agg(F.sum("n_messages")).scalar())
    return with_total.filter(
        col("n_messages") * threshold_denominator >= col("n_total")
    )
