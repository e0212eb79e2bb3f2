"""Durable checkpoints for incremental jobs: a watermark and a processed-file log.

Both persist a run's intent before it writes any output, and commit progress only afterwards.
A run interrupted in between is retried with the same run date and ID, so it overwrites its own
output and no data is lost or duplicated.
"""

import csv
import datetime
import io
import json
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from plimsoll.operators.arrivals import FILE_VERSION_KEY, exclude_newest_files
from plimsoll.operators.joins import anti_join
from plimsoll.sources import files
from plimsoll.sources.catalog import CATALOG_SCHEMA, Catalog, Source, list_files
from plimsoll.sources.store import StoredTable

RunDate = datetime.date | str | None


@dataclass(frozen=True)
class Run:
    """The date and ID that identify a job run."""

    run_date: str
    run_id: str

    @classmethod
    def labelled(cls, run_date: RunDate = None, run_id: str | None = None) -> "Run":
        """Create a run, defaulting to today's UTC date and a random UUID."""
        run_date = run_date or datetime.datetime.now(datetime.UTC).date()
        run_id = run_id or str(uuid.uuid4())
        if not re.fullmatch(r"[\w.-]+", run_id, re.ASCII):
            raise ValueError(
                f"A run id names a folder, so it may hold only letters, digits, . _ and -: {run_id!r}"
            )
        return cls(datetime.date.fromisoformat(str(run_date)).isoformat(), run_id)

    def stamp(self, df: DataFrame) -> DataFrame:
        """Add `run_date` and `run_id` as literal columns, constant across rows and task retries."""
        return df.withColumns(
            {"run_date": lit(self.run_date).cast("date"), "run_id": lit(self.run_id)}
        )

    def folder(self, table_path: str) -> str:
        """Return this run's partition directory under `table_path`."""
        return f"{table_path}/run_date={self.run_date}/run_id={self.run_id}"


def write_csv(path: str, rows: Iterable[Sequence]) -> None:
    """Atomically overwrite a small headerless CSV file."""
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    files.write_atomic(path, buffer.getvalue().encode())


def load_watermark(path: str) -> float:
    """Return the timestamp in the last row of a (path, epoch seconds) CSV, or 0 if it is missing or empty."""
    if not files.info(path).is_file:
        return 0.0
    rows = [
        row
        for row in csv.reader(io.StringIO(files.read(path).decode(), newline=""))
        if row
    ]
    return float(rows[-1][1]) if rows else 0.0


def save_watermark(path: str, file_path: str, mtime: float) -> None:
    """Overwrite the watermark with the given file path and modification time."""
    write_csv(path, [[file_path, repr(mtime)]])


@contextmanager
def advancing_mark(
    path: str, file_path: str, mtime: float, run_date: RunDate = None
) -> Iterator[Run]:
    """Yield a new or resumed run, and advance the watermark to this file only if the block succeeds."""
    intent_path = f"{path}.run"
    watermark = load_watermark(path)
    intent = (
        json.loads(files.read(intent_path)) if files.info(intent_path).is_file else {}
    )
    run = (
        Run(**intent["run"])
        if intent.get("from_mark") == watermark
        else Run.labelled(run_date)
    )
    files.write_atomic(
        intent_path, json.dumps({"from_mark": watermark, "run": asdict(run)}).encode()
    )
    yield run
    save_watermark(path, file_path, mtime)
    files.write_atomic(intent_path, b"{}")


@dataclass(frozen=True)
class FileBatch:
    """The input files for one run. Runs are numbered from 1."""

    run_no: int
    run: Run
    catalog: Catalog


class ProcessedFileLog:
    """A table of every processed file version, stored in `folder`."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._planned = StoredTable(spark, f"{folder}/planned")
        self._taken = StoredTable(spark, f"{folder}/taken")

    def taken(self) -> DataFrame:
        """Return the catalog rows of all committed runs, with their `run_no`."""
        return self._taken.read(
            like=self._spark.read.schema(f"{CATALOG_SCHEMA}, run_no int").parquet()
        )

    def begin(
        self, source: Source, exclude_newest: bool = True, run_date: RunDate = None
    ) -> FileBatch:
        """Return the uncommitted batch of an interrupted run, or else plan a new batch of unprocessed files.

        A file is reprocessed if it was modified after it was processed.
        """
        if self._planned.version() == self._taken.version():
            listing = list_files(self._spark, source).files.filter("mtime IS NOT NULL")
            pending = Catalog.of(
                anti_join(
                    exclude_newest_files(listing) if exclude_newest else listing,
                    self.taken(),
                    FILE_VERSION_KEY,
                )
            )
            sizes = {
                "n_files": pending.n_files,
                "n_bytes": pending.n_bytes,
                "largest": pending.largest,
            }
            self._planned.replace(
                pending.files, run=asdict(Run.labelled(run_date)), sizes=sizes
            )
        metadata = self._planned.notes()
        return FileBatch(
            self._planned.version() + 1,
            Run(**metadata["run"]),
            Catalog(self._planned.read(), **metadata["sizes"]),
        )

    def commit(self, batch: FileBatch) -> None:
        """Mark the batch's files as processed. Call this once its output is complete."""
        self._taken.in_batch(batch.run_no - 1).append(
            batch.catalog.files.withColumn("run_no", lit(batch.run_no))
        )
