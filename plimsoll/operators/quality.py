"""Data quality checks for the decoded feed: invalid values, duplicate deliveries and receiver delays."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    concat_ws,
    count,
    isnotnull,
    isnull,
    min_by,
    size,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from plimsoll.functions.columns import with_pushdown_barrier, is_true
from plimsoll.functions.fields import (
    is_digits,
    is_positive_finite,
    nil_fields,
    has_keys,
    has_valid_position,
)
from plimsoll.functions.time import (
    HOUR,
    SECOND,
    parse_timestamp,
    parse_timestamp_micros,
    to_utc_date,
)
from plimsoll.operators.medians import tally
from plimsoll.schema import MESSAGE_FIELDS


def get_quality_checks() -> dict[str, Column]:
    """Return a mapping from problem name to failure condition, in reporting order."""
    sent_at = col("_sent_at")
    return {
        "no_mmsi": isnull("mmsi"),
        "bad_mmsi": ~is_digits("mmsi", 9),
        "no_time": isnull("timestamp"),
        "bad_time": isnotnull("timestamp") & sent_at.isNull(),
        "future_time": sent_at > col("received_at"),
        "bad_position": (has_keys("lat") | has_keys("lon"))
        & ~is_true(has_valid_position()),
        "bad_draught": has_keys("draught") & ~is_true(is_positive_finite("draught")),
    }


def with_problems(messages: DataFrame) -> DataFrame:
    """Add `problems`, the names of the failed checks from `get_quality_checks`, and `clean`, true if none failed."""
    failures = array(
        *(
            when(condition, name).otherwise("")
            for name, condition in get_quality_checks().items()
        )
    )
    return (
        messages.withColumn("_sent_at", parse_timestamp())
        .withColumn("problems", with_pushdown_barrier(array_remove(failures, "")))
        .withColumn("clean", size("problems") == 0)
        .drop("_sent_at")
    )


def deduplicate_messages(
    messages: DataFrame, fields: Iterable[str] = MESSAGE_FIELDS
) -> DataFrame:
    """Deduplicate messages, keeping the earliest received and adding `n_copies` and `last_received_at`.

    Messages are duplicates if they have the same fields with equal values; nil differs from absent.
    Grouping by the fields themselves is exact, and combines duplicates before the shuffle.
    Their hash comes first in the grouping key only to make sorting cheaper.
    """
    fields = list(fields)
    metadata_columns = [name for name in messages.columns if name not in fields]
    return (
        messages.groupBy(xxhash64(*fields), *fields, concat_ws(",", nil_fields(fields)))
        .agg(
            min_by(struct(*metadata_columns), struct("received_at", "msg_id")).alias(
                "_first"
            ),
            count("*").alias("n_copies"),
            F.max("received_at").alias("last_received_at"),
        )
        .select("_first.*", *fields, "n_copies", "last_received_at")
    )


def summarize_receiver_health(messages: DataFrame) -> DataFrame:
    """Summarize message volume, invalid timestamps and delivery delays per receiver and day received."""
    delays = messages.select(
        "device",
        to_utc_date("received_at").alias("day"),
        (unix_micros("received_at") - parse_timestamp_micros()).alias("delay"),
    )
    delay, n = col("delay"), col("n")

    def count_messages_if(condition: Column) -> Column:
        return F.sum(when(condition, n).otherwise(0))

    return (
        tally(delays, ["device", "day"], "delay")
        .groupBy("device", "day")
        .agg(
            F.sum(n).alias("n_messages"),
            count_messages_if(delay.isNull()).alias("n_no_time"),
            count_messages_if(delay < 0).alias("n_future"),
            count_messages_if(delay > HOUR).alias("n_late"),
            (F.max(when(col("is_median"), delay)) / SECOND).alias("median_delay"),
        )
    )
