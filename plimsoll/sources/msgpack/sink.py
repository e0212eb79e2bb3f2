"""Write rows to numbered MessagePack files.

Each task encodes its own partition and writes part files to a hidden staging directory, so the sink
shuffles no records and many tasks can contribute to one large file. Once all parts are staged, each
file's parts are concatenated and moved to the final path. An interrupted run leaves no partial file
at that path, and task retries are idempotent.
"""

import collections
import hashlib
import itertools
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    count,
    flatten,
    isnotnull,
    lit,
    now,
    sort_array,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plimsoll.functions.columns import quoted
from plimsoll.functions.paths import base_name, format_numbered_path
from plimsoll.schema import to_ddl
from plimsoll.sources import files
from plimsoll.sources.catalog import Catalog
from plimsoll.sources.msgpack.encode import Encoding, concat_records
from plimsoll.workspace import materialize, materialize_with_metrics

_PART_COLUMNS = {
    "file_no": "bigint",
    "part": "bigint",
    "staged": "string",
    "sha256": "string",
}
_COPY_BYTES = 16 << 20
_PART_METADATA_BATCH_SIZE = 1000

# Consecutive encoded rows of one part, and their summary statistics (`tallies`).
_EncodedChunk = tuple[pa.RecordBatch, list[dict]]


def write_files(
    df: DataFrame,
    pattern: str,
    sort_cols: Sequence[str],
    encoding: Encoding,
    min_files: int = 0,
) -> Catalog:
    """Write each row to the path given by `pattern` and its `file_no`, overwriting any existing file.

    Records in a file are sorted by `part`, then `sort_cols`. Rows with the same `file_no` and `part`
    must be in the same partition. Unused file numbers produce empty files, up to the highest
    `file_no` or until there are `min_files` files.

    Returns a catalog of the written files with their `file_no`, `n_records`, `sha256` and the
    encoding's counts, plus `tallies` if `encoding.tally` is set.
    """
    spark = df.sparkSession
    pattern = files.absolute_path(pattern)
    if "%s" in posixpath.dirname(pattern):
        raise ValueError(
            f"The number belongs in the file name, not in the folder: {pattern!r}"
        )
    path = format_numbered_path(pattern, "file_no")
    sum_cols = ["size_bytes", "n_records", *encoding.counts]
    tally_columns = (
        {"tallies": f"array<struct<{encoding.tally.schema}>>"} if encoding.tally else {}
    )
    schema = StructType.fromDDL(
        to_ddl(_PART_COLUMNS | dict.fromkeys(sum_cols, "bigint") | tally_columns)
    )
    metadata_schema = to_arrow_schema(schema)

    def generate_file_numbers(limit: int) -> DataFrame:
        return spark.range(limit, numPartitions=1).toDF("file_no")

    with files.staging_folder(posixpath.dirname(pattern)) as staging_dir:
        parts = (
            df.sortWithinPartitions("file_no", "part", *sort_cols)
            .select("file_no", "part", *map(quoted, encoding.columns))
            .mapInArrow(
                lambda batches: _write_parts(
                    batches, encoding, staging_dir, metadata_schema
                ),
                schema,
            )
        )
        if min_files:
            parts = parts.unionByName(
                generate_file_numbers(min_files), allowMissingColumns=True
            )
        manifest, metrics = materialize_with_metrics(
            _commit_files(parts, path, staging_dir, sum_cols),
            n_files=count("*"),
            n_bytes=F.sum("size_bytes"),
            largest=F.max("size_bytes"),
            last_no=F.max("file_no"),
        )
        catalog = Catalog(
            manifest,
            metrics["n_files"],
            metrics["n_bytes"] or 0,
            metrics["largest"] or 0,
        )
        if not catalog.n_files or catalog.n_files > metrics["last_no"]:
            return catalog
        gaps = generate_file_numbers(metrics["last_no"]).join(
            manifest, "file_no", "left_anti"
        )
        empty_files = _commit_files(
            parts.limit(0).unionByName(gaps, allowMissingColumns=True),
            path,
            staging_dir,
            sum_cols,
        )
        return replace(
            catalog,
            files=manifest.unionByName(materialize(empty_files)),
            n_files=metrics["last_no"] + 1,
        )


def replace_files(
    df: DataFrame, pattern: str, sort_cols: Sequence[str], encoding: Encoding
) -> Catalog:
    """Like `write_files`, but also truncate any higher-numbered files left by a previous run."""
    return write_files(
        df, pattern, sort_cols, encoding, min_files=next_file_number(pattern)
    )


def write_partitions(
    df: DataFrame, pattern: str, sort_cols: Sequence[str], encoding: Encoding
) -> Catalog:
    """Write one file per partition, overwriting all files from a previous run."""
    numbered_df = df.withColumns({"file_no": spark_partition_id(), "part": lit(0)})
    return replace_files(numbered_df, pattern, sort_cols, encoding)


def next_file_number(pattern: str) -> int:
    """Return one more than the highest number of any existing file matching `pattern`, or 0 if there is none."""
    folder, name = posixpath.split(files.absolute_path(pattern))
    name_regex = re.compile("(0|[1-9][0-9]*)".join(map(re.escape, name.split("%s"))))
    matches = map(name_regex.fullmatch, files.list_file_names(folder))
    return max((int(match[1]) + 1 for match in matches if match), default=0)


def _write_parts(
    batches: Iterator[pa.RecordBatch],
    encoding: Encoding,
    staging_dir: str,
    metadata_schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Write each part to a directory unique to this task attempt, and yield the part metadata."""
    attempt_dir = f"{staging_dir}/{uuid.uuid4().hex}"
    part_metadata = (
        {"file_no": file_no, "part": part}
        | _write_part(f"{attempt_dir}/{file_no}-{part}", (chunk for _, chunk in group))
        for (file_no, part), group in itertools.groupby(
            _iter_encoded_chunks(batches, encoding), key=lambda item: item[0]
        )
    )
    for metadata_batch in itertools.batched(part_metadata, _PART_METADATA_BATCH_SIZE):
        yield pa.RecordBatch.from_pylist(list(metadata_batch), metadata_schema)


def _iter_encoded_chunks(
    batches: Iterable[pa.RecordBatch], encoding: Encoding
) -> Iterator[tuple[tuple, _EncodedChunk]]:
    """Encode batches and split them into chunks wherever `file_no` or `part` changes."""
    for batch in filter(len, encoding.expand(batches)):
        encoded = pa.record_batch(encoding.encode(batch))
        file_no = batch["file_no"].to_numpy()
        part = batch["part"].to_numpy()
        boundaries = 1 + np.flatnonzero(np.diff(file_no) | np.diff(part))
        for start, stop in itertools.pairwise([0, *boundaries, batch.num_rows]):
            tallies = (
                encoding.tally.summarize(batch.slice(start, stop - start)).to_pylist()
                if encoding.tally
                else []
            )
            yield (int(file_no[start]), int(part[start])), (
                encoded.slice(start, stop - start),
                tallies,
            )


def _write_part(staged_path: str, chunks: Iterable[_EncodedChunk]) -> dict:
    digest = hashlib.sha256()
    totals = collections.Counter()
    all_tallies = []
    with files.create(staged_path) as stream:
        for batch, tallies in chunks:
            content = concat_records(batch["record"])
            stream.write(content)
            digest.update(content)
            counts = {
                name: batch[name].sum().as_py()
                for name in batch.column_names
                if name != "record"
            }
            totals.update(size_bytes=len(content), n_records=batch.num_rows, **counts)
            all_tallies += tallies
    return {
        "staged": staged_path,
        "sha256": digest.hexdigest(),
        "tallies": all_tallies,
        **totals,
    }


def _commit_files(
    parts: DataFrame, path: Column, staging_dir: str, sum_cols: list[str]
) -> DataFrame:
    """Return the output file manifest. Evaluating a row commits its file as a side effect."""

    def commit_batch(paths: pa.Array, parts_per_file: pa.Array) -> pa.Array:
        commits = zip(paths.to_pylist(), parts_per_file.to_pylist())
        return pa.array(
            [
                _commit_file(target, file_parts, staging_dir)
                for target, file_parts in commits
            ],
            pa.string(),
        )

    staged_part = when(isnotnull("staged"), struct("part", "staged", "sha256"))
    tally_aggs = (
        [flatten(collect_list("tallies")).alias("tallies")]
        if "tallies" in parts.columns
        else []
    )
    return (
        parts.repartition(parts.sparkSession.sparkContext.defaultParallelism, "file_no")
        .groupBy("file_no")
        .agg(
            path.alias("path"),
            sort_array(collect_list(staged_part)).alias("parts"),
            *(zeroifnull(F.sum(name)).alias(name) for name in sum_cols),
            *tally_aggs,
        )
        .select(
            "path",
            base_name("path").alias("file_name"),
            now().alias("mtime"),
            "file_no",
            *sum_cols,
            *(["tallies"] if tally_aggs else []),
            arrow_udf(commit_batch, "string")
            .asNondeterministic()("path", "parts")
            .alias("sha256"),
        )
    )


def _commit_file(path: str, parts: list[dict], staging_dir: str) -> str:
    """Commit the staged parts as a single file at `path` and return its SHA-256."""
    if len(parts) == 1:
        try:
            files.move(parts[0]["staged"], path)
        except FileNotFoundError:
            # An earlier attempt of this task may have moved the part already.
            if _file_sha256(path) != parts[0]["sha256"]:
                raise
        return parts[0]["sha256"]
    merged_path = f"{staging_dir}/{uuid.uuid4().hex}"
    digest = hashlib.sha256()
    with files.create(merged_path) as stream:
        for chunk in itertools.chain.from_iterable(
            _read_chunks(part["staged"]) for part in parts
        ):
            stream.write(chunk)
            digest.update(chunk)
    files.move(merged_path, path)
    return digest.hexdigest()


def _read_chunks(path: str) -> Iterator[bytes]:
    offset = 0
    while chunk := files.read(path, offset, _COPY_BYTES):
        yield chunk
        offset += len(chunk)


def _file_sha256(path: str) -> str:
    digest = hashlib.sha256()
    for chunk in _read_chunks(path):
        digest.update(chunk)
    return digest.hexdigest()
