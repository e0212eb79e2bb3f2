"""Streaming enrichment, deduplication and hourly aggregation of decoded messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from plimsoll.functions.columns import with_pushdown_barrier, floor_div, is_true
from plimsoll.functions.fields import is_positive_finite, has_valid_position
from plimsoll.functions.time import (
    HOUR,
    parse_timestamp,
    parse_timestamp_micros,
    to_utc_date,
)
from plimsoll.operators.interpolation import interpolate
from plimsoll.operators.joins import lookup_join
from plimsoll.operators.messages import POSITION_KEYS, filter_has_keys
from plimsoll.schema import WEATHER_PARAMETERS
from plimsoll.sources.store import StoredTable
from plimsoll.streaming.runner import drain

REPORT_FIELDS = ["mmsi", "timestamp", "type", "lat", "lon", "draught"]


def enrich_with_weather(
    messages: DataFrame, forecasts: DataFrame, folder: str
) -> DataFrame:
    """Append position messages, enriched with `event_time` and weather, to the `messages` table and return it.

    For a large grid, each micro-batch reads only the days and builds only the tiles that it needs.
    """
    table = StoredTable(messages.sparkSession, f"{folder}/messages")
    positions = filter_has_keys(messages, POSITION_KEYS).withColumn(
        "event_time", parse_timestamp()
    )

    def append_enriched(batch_df: DataFrame, batch_id: int) -> None:
        table.in_batch(batch_id).append(
            interpolate(batch_df, forecasts, micros=unix_micros("event_time"))
        )

    drain(positions, folder, append_enriched)
    return table.read(
        like=positions.withColumns(
            dict.fromkeys(WEATHER_PARAMETERS, lit(None).cast("double"))
        )
    )


def deduplicate(messages: DataFrame, folder: str) -> DataFrame:
    """Append the first occurrence of each report to the `reports` table and return the table.

    Duplicates can arrive arbitrarily far apart, so a state store would grow without bound. Batches
    are anti-joined against the output table instead. Duplicates share an event date, so only the day
    partitions present in the batch are read.
    """
    reports = StoredTable(messages.sparkSession, f"{folder}/reports", "day")

    def deduplicate_batch(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(*REPORT_FIELDS).agg(
            F.min("msg_id").alias("msg_id"), to_utc_date(parse_timestamp()).alias("day")
        )

    def append_new_reports(batch_df: DataFrame, batch_id: int) -> None:
        table = reports.in_batch(batch_id)
        new_reports = deduplicate_batch(batch_df)
        if table.exists():
            new_reports, days = table.stage(new_reports)
            new_reports = lookup_join(
                new_reports,
                table.read(days).select(*REPORT_FIELDS),
                REPORT_FIELDS,
                "left_anti",
            )
        table.append(new_reports)

    stream = messages.select("msg_id", *REPORT_FIELDS)
    drain(stream, folder, append_new_reports)
    return reports.read(like=stream).select(*stream.columns)


def count_hourly_traffic(
    messages: DataFrame, folder: str, max_delay: int = HOUR
) -> DataFrame:
    """Update and return the `counts` table, aggregated by receiver and event-time hour.

    Messages with an invalid or future timestamp, or delayed by more than `max_delay`, are quarantined
    in the `untimely` table. Lateness is evaluated per message, because with a watermark one bad clock
    could cause all other senders' messages to be dropped. Each table has its own streaming query,
    so the aggregation reads only the columns it needs.
    """
    spark = messages.sparkSession
    group_keys = ["device", "hour_start"]
    counts = StoredTable(spark, f"{folder}/counts", "day")
    quarantine = StoredTable(spark, f"{folder}/untimely")
    count_conditions = {
        "n_messages": lit(True),
        "n_positions": has_valid_position(),
        "n_draughts": is_positive_finite("draught"),
    }
    timestamped = messages.withColumn(
        "_sent", with_pushdown_barrier(parse_timestamp_micros())
    )
    is_on_time = is_true(
        (unix_micros("received_at") - col("_sent")).between(0, max_delay)
    )
    increments = timestamped.filter(is_on_time).select(
        "device",
        timestamp_micros(floor_div("_sent", HOUR) * HOUR).alias("hour_start"),
        *(
            is_true(condition).cast("bigint").alias(name)
            for name, condition in count_conditions.items()
        ),
    )

    def sum_counts(df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in count_conditions)
        return df.groupBy(*group_keys).agg(
            *sums, to_utc_date("hour_start").alias("day")
        )

    def merge_counts(batch_df: DataFrame, batch_id: int) -> None:
        counts.in_batch(batch_id).merge(
            sum_counts(batch_df),
            lambda existing, updates: sum_counts(existing.unionByName(updates)),
        )

    def quarantine_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine.in_batch(batch_id).append(batch_df)

    drain(increments, counts.folder, merge_counts)
    drain(
        timestamped.filter(~is_on_time).drop("_sent"),
        quarantine.folder,
        quarantine_batch,
    )
    return counts.read(like=increments).select(*increments.columns)
