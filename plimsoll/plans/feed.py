"""Unpack the raw feed from a data directory's `feed_files` table into files."""

from pyspark.sql import SparkSession

from plimsoll.sources import files
from plimsoll.sources.catalog import Catalog, Source, unpack_folder
from plimsoll.sources.tables import read_table
from plimsoll.workspace import new_scratch_path


def feed_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> Catalog:
    """Unpack the feed into `output_dir` or the shared scratch directory. The catalog also lists missing files."""
    return unpack_folder(
        read_table(spark, data_dir, "feed_files"),
        output_dir or new_scratch_path(spark, "feed"),
    )


def restore_feed_folder(spark: SparkSession, data_dir: str) -> Source:
    """Unpack the feed and return its directory for a job to list.

    Returns the catalog instead if the storage cannot preserve file modification times.
    """
    feed_dir = new_scratch_path(spark, "feed")
    catalog = feed_files(spark, data_dir, feed_dir)
    return feed_dir if files.is_local(feed_dir) else catalog
