"""Validate, deduplicate and summarize the decoded feed, and write the results to tables."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import array_contains, count_if

from plimsoll.operators.quality import (
    deduplicate_messages,
    get_quality_checks,
    with_problems,
)
from plimsoll.operators.summaries import merge_sketches, build_vessel_sketches
from plimsoll.sources.store import StoredTable

log = logging.getLogger(__name__)


def split_by_quality(
    messages_df: DataFrame, clean_folder: str, quarantine_folder: str
) -> dict[str, int]:
    """Write valid messages to the clean table and quarantine the rest with their `problems`.

    Returns the number of messages that failed each quality check.
    """
    spark = messages_df.sparkSession
    checked_df = with_problems(messages_df)
    observation = Observation()
    failure_counts = [
        count_if(array_contains("problems", name)).alias(name)
        for name in get_quality_checks()
    ]
    quarantined_df = (
        checked_df.filter("NOT clean")
        .drop("clean")
        .observe(observation, *failure_counts)
    )
    StoredTable(spark, clean_folder).replace(
        checked_df.filter("clean").drop("clean", "problems")
    )
    StoredTable(spark, quarantine_folder).replace(quarantined_df)
    log.info("Messages per problem: %s", observation.get)
    return observation.get


def write_deduplicated_messages(messages_df: DataFrame, folder: str) -> DataFrame:
    """Write deduplicated messages, keeping the full row of each first arrival, and return the table."""
    table = StoredTable(messages_df.sparkSession, folder)
    table.replace(deduplicate_messages(messages_df))
    return table.read()


def update_vessel_sketches(
    messages_df: DataFrame, folder: str, batch_id: int | None = None
) -> DataFrame:
    """Merge messages into the stored sketches for each receiver and day, and return all sketches.

    Use a strictly increasing `batch_id` for new batches to make replaying a batch idempotent.
    """
    table = StoredTable(messages_df.sparkSession, folder, "day", batch_id)
    table.merge(
        build_vessel_sketches(messages_df),
        lambda existing, new: merge_sketches(existing.unionByName(new)),
    )
    return StoredTable(messages_df.sparkSession, folder).read()
