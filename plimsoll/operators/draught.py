"""Analyse vessel draught over time and along tracks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, timestamp_micros, when

from plimsoll.functions.fields import positive_or_null, is_positive_finite
from plimsoll.functions.time import SECOND
from plimsoll.operators.as_of import as_of_join
from plimsoll.operators.joins import skew_safe_lookup_join
from plimsoll.operators.medians import tally
from plimsoll.operators.series import fixes, readings, summarize_runs


def summarize_daily_draught(draught_reports: DataFrame) -> DataFrame:
    """Return report counts and the min, max and mean of the valid draughts per vessel and `date`."""
    draught = positive_or_null("draught")
    return draught_reports.groupBy("mmsi", "date").agg(
        count("*").alias("n_reports"),
        count(draught).alias("n_known"),
        F.min(draught).alias("min_draught"),
        F.max(draught).alias("max_draught"),
        avg(draught).alias("mean_draught"),
    )


def get_draught_periods(messages: DataFrame) -> DataFrame:
    """Return each vessel's periods of constant draught, with the `change` from the previous period."""
    draught = col("draught")
    prev_draught = col("prev.draught")
    runs = summarize_runs(
        readings(messages),
        ["draught"],
        continues=draught == prev_draught,
        draught=(F.max, draught),
        change=(F.max, when(draught != prev_draught, draught - prev_draught)),
        next_start=(F.max, when(draught != col("next.draught"), col("next.micros"))),
    )
    return runs.select(
        "mmsi",
        timestamp_micros("run_start").alias("valid_from"),
        timestamp_micros("next_start").alias("valid_to"),
        "draught",
        col("n_rows").alias("n_readings"),
        "change",
    )


def find_outliers(messages: DataFrame, factor: float = 4.0) -> DataFrame:
    """Return the reports whose draught is more than `factor` times above or below the vessel's median."""
    reports = messages.filter(isnotnull("mmsi") & is_positive_finite("draught")).select(
        "msg_id", "mmsi", "draught"
    )
    medians = (
        tally(reports, ["mmsi"], "draught")
        .filter("is_median")
        .selectExpr("mmsi", "draught AS median_draught")
    )
    draught = col("draught")
    median = col("median_draught")
    direction = when(draught > median * factor, "high").when(
        draught < median / factor, "low"
    )
    return (
        skew_safe_lookup_join(reports, medians, ["mmsi"], "msg_id", "inner")
        .select(*reports.columns, median, direction.alias("direction"))
        .filter("direction IS NOT NULL")
    )


def join_draught_to_fixes(messages: DataFrame) -> DataFrame:
    """Return every fix with the vessel's last reported draught and the age of that report."""
    return as_of_join(fixes(messages), readings(messages)).select(
        "msg_id",
        "mmsi",
        timestamp_micros("micros").alias("event_time"),
        col("earlier.msg_id").alias("reading_id"),
        "earlier.draught",
        ((col("micros") - col("earlier.micros")) / SECOND).alias("age_seconds"),
    )
