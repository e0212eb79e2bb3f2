"""List message files and their metadata without reading their contents."""

import itertools
import os
import posixpath
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileInfo
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, timestamp_micros, unix_micros

from plimsoll.functions.columns import named
from plimsoll.functions.paths import base_name
from plimsoll.sources import files
from plimsoll.workspace import materialize_with_metrics

CATALOG_SCHEMA = "path string, file_name string, mtime timestamp, size_bytes bigint"

_LISTING_SCHEMA = "path string, mtime_micros bigint, size_bytes bigint"
_ARROW_LISTING_SCHEMA = pa.schema(
    [("path", pa.string()), ("mtime_micros", pa.int64()), ("size_bytes", pa.int64())]
)
_LISTING_BATCH_SIZE = 10_000


class CatalogSummary(NamedTuple):
    """A listing's order-independent path hash and its `newest_file`. All fields are None for an empty listing."""

    paths_hash: int | None
    newest_path: str | None
    newest_name: str | None
    newest_micros: int | None


@dataclass(frozen=True)
class Catalog:
    """A snapshot of a file listing, so that every step of a job sees the same files.

    `files` has `path`, `file_name`, `mtime` and `size_bytes`; the last two are null for a file
    that is listed but missing. `largest` is the size of the largest file in bytes.
    """

    files: DataFrame
    n_files: int
    n_bytes: int
    largest: int
    known_summary: CatalogSummary | None = None

    @classmethod
    def of(cls, listing_df: DataFrame) -> "Catalog":
        """Materialize a listing and collect its metrics."""
        materialized_df, metrics = materialize_with_metrics(
            listing_df,
            n_files=F.count("*"),
            n_bytes=F.sum("size_bytes"),
            largest=F.max("size_bytes"),
            **_summary_aggregates(),
        )
        summary = CatalogSummary(*(metrics[name] for name in CatalogSummary._fields))
        return cls(
            materialized_df,
            metrics["n_files"],
            metrics["n_bytes"] or 0,
            metrics["largest"] or 0,
            summary,
        )

    def summary(self) -> CatalogSummary:
        """Return the summary identifying these files. Runs a Spark job only if it was not collected on materialization."""
        return self.known_summary or CatalogSummary(
            **self.files.agg(*named(**_summary_aggregates())).first().asDict()
        )

    def annotated(self, annotated_df: DataFrame) -> "Catalog":
        """Return a catalog of the same files with different columns, which a scan can propagate to their records."""
        return replace(self, files=annotated_df)

    def leading(self, count: int) -> "Catalog":
        """Return a catalog of the first `count` files by name. Its size metrics are upper bounds."""
        limited_df = self.files.orderBy("file_name", "path").limit(count)
        return Catalog(
            limited_df,
            min(count, self.n_files),
            min(count * self.largest, self.n_bytes),
            self.largest,
        )


Source = str | os.PathLike | Sequence[str] | DataFrame | Catalog


def list_files(spark: SparkSession, source: Source) -> Catalog:
    """Build a catalog from a folder (non-recursive), a file, a list of paths or a DataFrame with a `path` column.

    Listing a folder is inherently sequential. Remote folder listings include file sizes and modification
    times; for all other sources, these are fetched in parallel.
    A single path must exist, so that a mistyped or unmounted folder is not mistaken for an empty one.
    """
    if isinstance(source, Catalog):
        return source
    if isinstance(source, DataFrame):
        paths_df = source.select("path")
    elif isinstance(source, (str, os.PathLike)):
        if not files.exists(files.absolute_path(source)):
            raise FileNotFoundError(f"There is no file or folder {source}")
        if not files.is_local(str(source)) and files.is_folder(str(source)):
            listing_df = _create_path_df(spark, [source]).mapInArrow(
                _list_remote_folders, _LISTING_SCHEMA
            )
            return _build_catalog(
                listing_df.repartition(spark.sparkContext.defaultParallelism, "path")
            )
        paths_df = _create_path_df(spark, [source]).mapInArrow(
            _expand_folders, "path string"
        )
    else:
        paths_df = _create_path_df(spark, source)
    distinct_paths_df = paths_df.repartition(
        spark.sparkContext.defaultParallelism, "path"
    ).distinct()
    return _build_catalog(distinct_paths_df.mapInArrow(_stat_paths, _LISTING_SCHEMA))


def unpack_folder(packed_df: DataFrame, folder: str) -> Catalog:
    """Restore a folder from a DataFrame of `file_name`, `mtime` and `content`.

    A row with null content represents a missing file: it is catalogued but not created. Object
    stores set their own modification times, so there the originals are preserved only in the catalog.
    """
    folder = files.absolute_path(folder)

    def restore_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listing_rows = [
                _restore_file(folder, *(value.as_py() for value in row))
                for row in zip(*batch.columns)
            ]
            yield pa.RecordBatch.from_pylist(listing_rows, _ARROW_LISTING_SCHEMA)

    files.make_folder(folder)
    return _build_catalog(
        packed_df.select("file_name", unix_micros("mtime"), "content").mapInArrow(
            restore_files, _LISTING_SCHEMA
        )
    )


def newest_file(listing_df: DataFrame) -> DataFrame:
    """Return the file with the latest `mtime`, breaking ties by ascending file name."""
    return (
        listing_df.filter("mtime IS NOT NULL")
        .orderBy(desc("mtime"), "file_name")
        .limit(1)
    )


def _summary_aggregates() -> dict[str, Column]:
    sort_key = "IF(mtime IS NULL, NULL, struct(-unix_micros(mtime), file_name))"
    return {
        "paths_hash": expr("bit_xor(xxhash64(path))"),
        "newest_path": expr(f"min_by(path, {sort_key})"),
        "newest_name": expr(f"min_by(file_name, {sort_key})"),
        "newest_micros": expr("max(unix_micros(mtime))"),
    }


def _build_catalog(listing_df: DataFrame) -> Catalog:
    mtime = timestamp_micros("mtime_micros").alias("mtime")
    return Catalog.of(
        listing_df.select(
            "path", base_name("path").alias("file_name"), mtime, "size_bytes"
        )
    )


def _create_path_df(spark: SparkSession, paths: Iterable) -> DataFrame:
    return spark.createDataFrame(
        pa.table(
            {
                "path": pa.array(
                    [files.absolute_path(path) for path in paths], pa.string()
                )
            }
        )
    )


def _expand_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        file_paths = (
            (posixpath.join(path, name) for name in files.list_file_names(path))
            if files.is_folder(path)
            else [path]
        )
        for chunk in itertools.batched(file_paths, _LISTING_BATCH_SIZE):
            yield pa.record_batch({"path": chunk})


def _list_remote_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for folder in (path for batch in batches for path in batch["path"].to_pylist()):
        rows = (
            _to_listing_row(posixpath.join(folder, file_info.base_name), file_info)
            for file_info in files.list_file_infos(folder)
        )
        for chunk in itertools.batched(rows, _LISTING_BATCH_SIZE):
            yield pa.RecordBatch.from_pylist(chunk, _ARROW_LISTING_SCHEMA)


def _stat_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [
            _to_listing_row(path, files.info(path))
            for path in batch["path"].to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(rows, _ARROW_LISTING_SCHEMA)


def _to_listing_row(path: str, file_info: FileInfo) -> dict:
    if not file_info.is_file:
        return {"path": path}
    return {
        "path": path,
        "mtime_micros": file_info.mtime_ns // 1000,
        "size_bytes": file_info.size,
    }


def _restore_file(
    folder: str, name: str, mtime_micros: int, content: bytes | None
) -> dict:
    if "/" in name or name in ("", ".", ".."):
        raise ValueError(f"Not a plain file name: {name!r}")
    path = f"{folder}/{name}"
    if content is None:
        return {"path": path}
    files.restore(path, content, mtime_micros * 1000)
    return {"path": path, "mtime_micros": mtime_micros, "size_bytes": len(content)}
