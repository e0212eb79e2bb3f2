"""Streaming jobs that track each vessel's latest state and reception sessions."""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, unix_micros, when

from plimsoll.functions.columns import floor_div, named
from plimsoll.functions.fields import is_positive_finite, has_valid_position
from plimsoll.functions.time import DAY, parse_timestamp, to_utc_date
from plimsoll.operators.series import MAX_GAP
from plimsoll.sources.store import StoredTable
from plimsoll.streaming.runner import drain
from plimsoll.workspace import materialize


def track_vessel_state(messages: DataFrame, folder: str) -> DataFrame:
    """Upsert each vessel's message count, latest position and latest draught into `vessels`; return the table.

    Messages are ordered by event time, so late data never overwrites newer values. A message timestamped
    after its arrival is counted, but its values are ignored. The streaming state is one row per vessel.
    """
    vessels = StoredTable(messages.sparkSession, f"{folder}/vessels")

    def get_latest(condition: Column, *value_cols: str) -> Column:
        is_valid = condition & (col("sent_at") <= col("received_at"))
        return F.max(when(is_valid, struct("sent_at", "msg_id", *value_cols)))

    state = (
        messages.filter("mmsi IS NOT NULL")
        .withColumn("sent_at", parse_timestamp())
        .groupBy("mmsi")
        .agg(
            count("*").alias("n_messages"),
            get_latest(has_valid_position(), "lat", "lon").alias("fix"),
            get_latest(is_positive_finite("draught"), "draught").alias("reading"),
        )
        .selectExpr(
            "mmsi",
            "n_messages",
            "fix.sent_at AS position_time",
            "fix.lat",
            "fix.lon",
            "reading.sent_at AS draught_time",
            "reading.draught",
        )
    )

    def upsert_state(batch_df: DataFrame, batch_id: int) -> None:
        vessels.in_batch(batch_id).upsert(materialize(batch_df), ["mmsi"])

    drain(state, folder, upsert_state, "update")
    return vessels.read(like=state)


def track_sessions(
    messages: DataFrame, folder: str, max_gap: int = MAX_GAP
) -> DataFrame:
    """Maintain the `sessions` table of periods in which a vessel's messages arrive at most `max_gap` apart.

    Open sessions are included, and a late message may merge two existing sessions. The table is partitioned
    by session end date, so a batch rewrites only the partitions its earliest message can affect and later ones.
    """
    sessions = StoredTable(messages.sparkSession, f"{folder}/sessions", "day")

    def update_sessions(batch_df: DataFrame, batch_id: int) -> None:
        table = sessions.in_batch(batch_id)
        # Messages in one `max_gap`-wide bucket share a session, so even a hot key pre-aggregates to few rows.
        new_spans, days = table.stage(
            _merge_spans(batch_df, floor_div(unix_micros("start_time"), max_gap))
        )
        if days:
            cutoff_date = datetime.date.fromisoformat(min(days)) - datetime.timedelta(
                max_gap // DAY + 1
            )
            affected_days = {
                day for day in table.partitions() if day >= cutoff_date.isoformat()
            }
            spans = table.read(affected_days, like=new_spans).unionByName(new_spans)
            table.replace_partitions(_sessionize_spans(spans, max_gap), affected_days)

    received_at = col("received_at")
    message_spans = messages.filter("mmsi IS NOT NULL").select(
        "mmsi",
        *named(
            start_time=received_at,
            end_time=received_at,
            n_messages=lit(1).cast("bigint"),
        ),
    )
    drain(message_spans, folder, update_sessions)
    return sessions.read(like=message_spans).select(*message_spans.columns)


def _sessionize_spans(spans: DataFrame, max_gap: int) -> DataFrame:
    vessel_window = Window.partitionBy("mmsi").orderBy("start_time", "end_time")
    max_previous_end = F.max("end_time").over(
        vessel_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessionized = spans.withColumn(
        "after_silence",
        unix_micros("start_time") - unix_micros(max_previous_end) > max_gap,
    ).withColumn("session_no", count_if("after_silence").over(vessel_window))
    return _merge_spans(sessionized, col("session_no"))


def _merge_spans(spans: DataFrame, group_key: Column) -> DataFrame:
    return (
        spans.groupBy("mmsi", group_key.alias("_span"))
        .agg(
            *named(
                start_time=F.min("start_time"),
                end_time=F.max("end_time"),
                n_messages=F.sum("n_messages"),
            )
        )
        .withColumn("day", to_utc_date("end_time"))
        .drop("_span")
    )
