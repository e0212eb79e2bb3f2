"""Streaming jobs over draught readings that stay exact under arbitrarily late data.

A late message can change results that are already written, so the records adjacent in time must stay
available. They are stored in tables partitioned by day, and each batch reads only the affected partitions.
"""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bitwise_not,
    col,
    explode,
    inline,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    timestamp_micros,
)

from plimsoll.functions.columns import floor_div
from plimsoll.functions.time import DAY, MINUTE, micros_to_date
from plimsoll.operators.as_of import join_nearest_fixes
from plimsoll.operators.joins import matching, anti_join
from plimsoll.operators.series import fixes, readings, with_next
from plimsoll.sources.store import StoredTable
from plimsoll.streaming.runner import drain


def alert_on_changes(
    messages: DataFrame, folder: str, min_change: float = 0.5
) -> DataFrame:
    """Maintain the `alerts` table of readings that differ from the vessel's previous one by at least `min_change`.

    An adjacent reading is either on the same day or is the first or last reading of another day. The
    `day_ends` table stores those boundary readings, so gaps of any length need no scan of other days.
    """
    tables = _daily_tables(messages, folder, "alerts", "readings", "day_ends")

    def update_alerts(batch_df: DataFrame, batch_id: int) -> None:
        alerts, history, day_boundaries = (table.in_batch(batch_id) for table in tables)
        new_readings, days = history.append(batch_df)
        day_boundaries.replace_partitions(
            _get_daily_first_and_last(
                day_boundaries.read(days, like=new_readings).unionByName(new_readings)
            ),
            days,
        )

        same_day_readings = matching(
            history.read(days, like=new_readings), new_readings, ["mmsi", "day"]
        )
        existing = same_day_readings.unionByName(
            matching(day_boundaries.read(like=new_readings), new_readings, ["mmsi"])
        )
        combined = existing.withColumn("is_new", lit(False)).unionByName(
            new_readings.withColumn("is_new", lit(True))
        )
        pairs = with_next(combined, "draught", "is_new").filter(
            "next IS NOT NULL AND (is_new OR next.is_new)"
        )
        candidates, affected_days = alerts.stage(_pairs_to_alerts(pairs))
        new_alerts = candidates.filter(
            F.round(F.abs(col("draught") - col("previous_draught")), 6) >= min_change
        )
        unaffected = anti_join(
            alerts.read(affected_days, like=candidates),
            candidates,
            ["mmsi", "event_time"],
        )
        alerts.replace_partitions(unaffected.unionByName(new_alerts), affected_days)

    stream = _with_day_column(readings(messages))
    drain(stream, folder, update_alerts)
    return (
        tables[0]
        .read(like=_pairs_to_alerts(stream.withColumn("next", struct("*"))))
        .drop("day")
    )


def locate_readings(
    messages: DataFrame, folder: str, within: int = 10 * MINUTE
) -> DataFrame:
    """Maintain the `matches` table, which left-joins each reading to its vessel's nearest fix in time.

    `within` is the join tolerance. Readings and fixes may arrive in any order: an existing match is
    recomputed when a fix close to it in time arrives.
    """
    tables = _daily_tables(messages, folder, "matches", "fixes")

    def update_matches(batch_df: DataFrame, batch_id: int) -> None:
        matches, history = (table.in_batch(batch_id) for table in tables)
        new_fixes, fix_days = history.append(_with_day_column(fixes(batch_df)))
        new_readings = _with_day_column(readings(batch_df))
        existing_readings = matches.read(
            _get_neighbouring_days(fix_days, within), like=new_readings
        ).select(*new_readings.columns)
        pending, days = matches.stage(
            _filter_to_nearby_slots(existing_readings, new_fixes, within).unionByName(
                new_readings
            )
        )
        existing_fixes = _filter_to_nearby_slots(
            history.read(_get_neighbouring_days(days, within), like=new_fixes),
            pending,
            within,
        )
        new_matches = join_nearest_fixes(
            pending, existing_fixes.unionByName(new_fixes).drop("day"), within
        )
        unaffected = anti_join(
            matches.read(days, like=new_matches), pending, ["msg_id"]
        )
        matches.replace_partitions(unaffected.unionByName(new_matches), days)

    stream = messages.select("msg_id", "mmsi", "timestamp", "lat", "lon", "draught")
    drain(stream, folder, update_matches)
    result = tables[0].read(like=stream.withColumn("fix_id", col("msg_id")))
    return result.select("msg_id", "mmsi", "draught", "fix_id", "lat", "lon")


def _daily_tables(messages: DataFrame, folder: str, *names: str) -> list[StoredTable]:
    return [
        StoredTable(messages.sparkSession, f"{folder}/{name}", "day") for name in names
    ]


def _with_day_column(df: DataFrame) -> DataFrame:
    return df.withColumn("day", micros_to_date())


def _pairs_to_alerts(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        "mmsi",
        timestamp_micros("next.micros").alias("event_time"),
        "next.draught",
        timestamp_micros("micros").alias("previous_time"),
        col("draught").alias("previous_draught"),
        micros_to_date("next.micros").alias("day"),
    )


def _get_daily_first_and_last(df: DataFrame) -> DataFrame:
    """Return the first and last reading per vessel and day."""
    reading = struct("msg_id", "micros", "draught")
    first = min_by(reading, struct("micros", bitwise_not("msg_id")))
    last = max_by(reading, struct("micros", "msg_id"))
    boundaries = df.groupBy("mmsi", "day").agg(
        array_distinct(array(first, last)).alias("ends")
    )
    return boundaries.select("mmsi", "day", inline("ends"))


def _get_neighbouring_days(days: set[str], within: int) -> set[str]:
    max_offset_days = within // DAY + 1
    offsets = [
        datetime.timedelta(n_days)
        for n_days in range(-max_offset_days, max_offset_days + 1)
    ]
    return {
        str(datetime.date.fromisoformat(day) + offset)
        for day in days
        for offset in offsets
    }


def _filter_to_nearby_slots(
    df: DataFrame, other_df: DataFrame, within: int
) -> DataFrame:
    """Keep rows whose time bucket equals or is adjacent to that of an `other_df` row for the same vessel."""
    bucket = floor_div("micros", max(within, 1))
    nearby_buckets = other_df.select(
        "mmsi", explode(sequence(bucket - 1, bucket + 1)).alias("_slot")
    )
    return matching(
        df.withColumn("_slot", bucket), nearby_buckets, ["mmsi", "_slot"]
    ).drop("_slot")
