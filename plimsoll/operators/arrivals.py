"""Select the files to ingest incrementally from a growing directory.

The newest files are deferred, since they may still be being written. Progress is tracked either by
a single modification-time watermark, which misses late-arriving files, or by a ledger of ingested files.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from plimsoll.functions.time import SECOND, epoch_seconds
from plimsoll.operators.collections import zip_with_index
from plimsoll.operators.joins import anti_join
from plimsoll.sources.catalog import newest_file
from plimsoll.workspace import materialize, materialize_with_count

FILE_VERSION_KEY = ["file_name", "mtime"]


def filter_modified_between(listing: DataFrame, start: float, end: float) -> DataFrame:
    """Return the files modified strictly between `start` and `end`, given in epoch seconds."""
    mtime = epoch_seconds("mtime")
    return listing.filter((mtime > start) & (mtime < end))


def get_latest_mtime(listing: DataFrame) -> float | None:
    """Return the latest modification time in epoch seconds, or None if there are no files."""
    return listing.agg(epoch_seconds(F.max("mtime"))).first()[0]


def exclude_newest_files(listing: DataFrame) -> DataFrame:
    """Filter out all files that share the latest modification time."""
    return listing.filter(col("mtime") < listing.agg(F.max("mtime")).scalar())


def with_status(listing: DataFrame, watermark: float) -> DataFrame:
    """Add each file's `status` (`done`, `held` or `due`) given `watermark`, and flag one file as `is_newest`."""
    latest = newest_file(listing).select(struct("mtime", "path")).scalar()
    status = (
        when(epoch_seconds("mtime") <= watermark, "done")
        .when(col("mtime") == latest["mtime"], "held")
        .otherwise("due")
    )
    existing_files = listing.filter("mtime IS NOT NULL")
    return existing_files.withColumns(
        {"status": status, "is_newest": col("path") == latest["path"]}
    )


def find_versions_to_ingest(
    listings: DataFrame, ingested: DataFrame | None = None
) -> DataFrame:
    """Return the file versions to ingest at these polls, excluding those already in `ingested`.

    A version is ingested at the first poll in which it is not among the newest files, regardless of age.
    `read_no` numbers each file's ingested versions, of which there is at most one per poll.
    """
    polls = materialize(
        listings.groupBy("polled_at").agg(F.max("mtime").alias("newest"))
    )
    versions = (
        listings.join(polls, "polled_at", "left")
        .filter("mtime < newest")
        .groupBy(*FILE_VERSION_KEY)
        .agg(
            F.min("polled_at").alias("taken_at"),
            min_by("size_bytes", "polled_at").alias("size_bytes"),
        )
    )
    read_no = row_number().over(Window.partitionBy("file_name").orderBy("taken_at"))
    if ingested is None:
        return versions.withColumn("read_no", read_no)
    return (
        anti_join(versions, ingested, FILE_VERSION_KEY)
        .join(
            ingested.groupBy("file_name").agg(F.max("read_no").alias("read_no")),
            "file_name",
            "left",
        )
        .withColumn("read_no", zeroifnull("read_no") + read_no)
    )


def compute_poll_watermarks(
    listings: DataFrame, initial_watermark: float = 0.0
) -> DataFrame:
    """Return the watermarks before and after each poll, the `newest_file` that sets the latter, and `is_last`."""
    latest_name = F.min(struct((-unix_micros("mtime")).alias("age"), "file_name"))[
        "file_name"
    ]
    polls, n_polls = materialize_with_count(
        listings.groupBy("polled_at").agg(
            F.max("mtime").alias("mark_after"), latest_name.alias("newest_file")
        )
    )
    indexed_polls = materialize(
        zip_with_index(polls, ["polled_at"], "poll_no", n_polls)
    )
    previous_watermarks = indexed_polls.selectExpr(
        "poll_no + 1 AS poll_no", "mark_after AS mark_before"
    )
    return indexed_polls.join(previous_watermarks, "poll_no", "left").select(
        "polled_at",
        coalesce(
            "mark_before", timestamp_micros(lit(round(initial_watermark * SECOND)))
        ).alias("mark_before"),
        "mark_after",
        "newest_file",
        (col("poll_no") == n_polls - 1).alias("is_last"),
    )


def summarize_watermark_runs(
    listings: DataFrame, initial_watermark: float = 0.0
) -> DataFrame:
    """Summarize each poll: its watermarks, the number of files listed, and the files and bytes ingested."""
    watermarks = compute_poll_watermarks(listings, initial_watermark).drop("is_last")
    is_ingested = _is_between_watermarks()
    return (
        listings.join(watermarks, "polled_at", "left")
        .groupBy(*watermarks.columns)
        .agg(
            count("*").alias("n_listed"),
            count_if(is_ingested).alias("n_taken"),
            F.sum(when(is_ingested, col("size_bytes")).otherwise(0)).alias(
                "bytes_taken"
            ),
        )
    )


def find_files_missed_by_watermark(listings: DataFrame) -> DataFrame:
    """Return the files whose final version was missed by watermark-based ingestion.

    The `reason` is `waiting` if the version is currently deferred, `newest` if it was deferred earlier
    and its modification time became the watermark, and `late` if it arrived behind the watermark.
    """
    is_deferred = col("mtime") == col("mark_after")
    reason = when(bool_or(is_deferred & col("is_last")), "waiting").when(
        bool_or(is_deferred), "newest"
    )
    versions = (
        listings.join(compute_poll_watermarks(listings), "polled_at", "left")
        .groupBy(*FILE_VERSION_KEY)
        .agg(
            F.max("polled_at").alias("last_listed"),
            max_by("size_bytes", "polled_at").alias("size_bytes"),
            bool_or(_is_between_watermarks()).alias("taken"),
            bool_or("is_last").alias("still_listed"),
            reason.otherwise("late").alias("reason"),
        )
    )
    final_version = max_by(
        struct("mtime", "size_bytes", "reason", "taken", "still_listed"), "last_listed"
    )
    return (
        versions.groupBy("file_name")
        .agg(final_version.alias("final"), bool_or("taken").alias("read_before"))
        .filter("NOT final.taken")
        .select(
            "file_name",
            "final.mtime",
            "final.size_bytes",
            "final.reason",
            "read_before",
            "final.still_listed",
        )
    )


def _is_between_watermarks() -> Column:
    return expr("mtime > mark_before AND mtime < mark_after")
