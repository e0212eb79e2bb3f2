"""Versioned Parquet tables that can be updated while other jobs read them.

Spark cannot overwrite a directory that it is reading, nor replace one atomically. An update therefore
writes new directories, then commits a small numbered manifest listing the active ones. Data files are
never overwritten or deleted, and an interrupted update leaves the previous version intact. Each table
supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, lit
from pyspark.sql.types import StructType

from plimsoll.operators.joins import anti_join
from plimsoll.sources import files
from plimsoll.workspace import materialize_with_metrics

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass
class StoredTable:
    """A table in `folder`, optionally partitioned by a low-cardinality date or integer column.

    Only writers need `partition_by`; readers discover the partitioning from the table. Partitions
    are identified by their values as strings.
    """

    spark: SparkSession
    folder: str
    partition_by: str | None = None
    batch_id: int | None = None

    def __post_init__(self):
        self.folder = files.qualify_path(self.folder)

    def in_batch(self, batch_id: int) -> "StoredTable":
        """Return a snapshot of the table as it was before the given micro-batch.

        Each batch commits one update. Replaying the batch replaces the earlier attempt's commit.
        """
        return replace(self, batch_id=batch_id)

    def version(self) -> int | None:
        """Return the latest visible version number, or None if there is none."""
        versions = [
            int(name.removesuffix(".json"))
            for name in files.list_file_names(f"{self.folder}/_versions")
        ]
        return max(
            (
                version
                for version in versions
                if self.batch_id is None or version < self.batch_id
            ),
            default=None,
        )

    def exists(self) -> bool:
        """Return whether a version has been committed, even an empty one."""
        return self.version() is not None

    def notes(self) -> dict:
        """Return the writer-supplied metadata about the table's layout."""
        return self._state()["notes"]

    def partitions(self) -> set[str]:
        """Return the values of the non-empty partitions."""
        return set(map(_parse_partition_value, self._state()["folders"]))

    def read(
        self, partitions: Collection[str] | None = None, like: DataFrame | None = None
    ) -> DataFrame:
        """Read the whole table, or only the given partitions.

        If the table does not exist and `like` is given, return an empty DataFrame with its schema.
        """
        state = self._state()
        if state["schema"]:
            folders = [
                name
                for name in state["folders"]
                if partitions is None or _parse_partition_value(name) in partitions
            ]
            return self._read(folders, StructType.fromJson(state["schema"]))
        if like is None:
            raise FileNotFoundError(f"No table has been stored in {self.folder}")
        return self._read([], like.schema)

    def replace(self, df: DataFrame, **metadata) -> None:
        """Overwrite the table with `df` without repartitioning; see `gathered`."""
        self._update(df, [], metadata)

    def append(self, df: DataFrame) -> tuple[DataFrame, set[str]]:
        """Append `df` to the table. Return the new rows read back from storage, and the affected partitions."""
        state = self._state()
        new_folders = self._update(df, state["folders"], state["notes"])
        return self._read(new_folders, df.schema), set(
            map(_parse_partition_value, new_folders)
        )

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[str], rebalance: bool = True
    ) -> None:
        """Drop the given partitions and append `df`, rebalanced by default. Other partitions' files are untouched."""
        state = self._state()
        retained_folders = [
            name
            for name in state["folders"]
            if _parse_partition_value(name) not in partitions
        ]
        self._update(
            self.gathered(df) if rebalance else df, retained_folders, state["notes"]
        )

    def merge(
        self, df: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Rewrite the affected partitions as `merge_fn(existing_df, df)`, or create a missing table from `df`."""
        if not self.exists():
            self.replace(self.gathered(df))
        elif self.partition_by:
            df, affected_partitions = self.stage(df)
            self.replace_partitions(
                merge_fn(self.read(affected_partitions), df), affected_partitions
            )
        else:
            self.replace(merge_fn(self.read(), df))

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert `df` on `keys`, which must determine the partition."""
        self.merge(
            df,
            lambda existing_df, updates_df: anti_join(
                existing_df, updates_df, keys
            ).unionByName(updates_df),
        )

    def stage(self, df: DataFrame) -> tuple[DataFrame, set[str]]:
        """Materialize `df` and return it with its distinct partition values."""
        partition_value = coalesce(
            col(self.partition_by).cast("string"), lit(_NULL_PARTITION)
        )
        df, metrics = materialize_with_metrics(
            df, partitions=collect_set(partition_value)
        )
        return df, set(metrics["partitions"])

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition column to avoid small files. Spark splits large partitions across tasks."""
        return df.hint("rebalance", self.partition_by) if self.partition_by else df

    def superseded(self) -> list[str]:
        """List the directories that the latest version does not reference, for a retention job to delete."""
        active_folders = self._state()["folders"]
        write_folders = [
            name
            for name in files.list_folder_names(self.folder)
            if name.startswith("write=")
        ]
        candidates = {
            name
            for folder in write_folders
            if folder not in active_folders
            for name in self._subfolders(folder) or [folder]
        }
        return sorted(
            f"{self.folder}/{name}" for name in candidates.difference(active_folders)
        )

    def _state(self) -> dict:
        version = self.version()
        if version is None:
            return {"schema": None, "folders": [], "notes": {}}
        return json.loads(files.read(self._version_file(version)))

    def _read(self, folders: list[str], schema: StructType) -> DataFrame:
        reader = self.spark.read.schema(schema)
        if not folders:
            return reader.parquet().limit(0)
        paths = (files.escape_glob(f"{self.folder}/{name}") for name in folders)
        return (
            reader.option("basePath", self.folder)
            .parquet(*paths)
            .to(schema.toNullable())
        )

    def _update(
        self, df: DataFrame, retained_folders: list[str], metadata: dict
    ) -> list[str]:
        latest_version = self.version()
        next_version = 0 if latest_version is None else latest_version + 1
        write_folder = f"write=w{uuid.uuid4().hex}"
        df.write.parquet(f"{self.folder}/{write_folder}", partitionBy=self.partition_by)
        new_folders = (
            self._subfolders(write_folder) if self.partition_by else [write_folder]
        )
        state = json.dumps(
            {
                "schema": df.schema.jsonValue(),
                "folders": retained_folders + new_folders,
                "notes": metadata,
            }
        )
        files.write_atomic(
            self._version_file(
                next_version if self.batch_id is None else self.batch_id
            ),
            state.encode(),
        )
        return new_folders

    def _subfolders(self, write_folder: str) -> list[str]:
        return [
            f"{write_folder}/{name}"
            for name in files.list_folder_names(f"{self.folder}/{write_folder}")
            if "=" in name
        ]

    def _version_file(self, version: int) -> str:
        return f"{self.folder}/_versions/{version:010d}.json"


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]
