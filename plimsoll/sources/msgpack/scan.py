"""Read MessagePack files into DataFrames.

A file's records are its complete top-level values before its first fault. A fault is `missing`,
`unreadable`, `invalid` (an invalid format byte, or a string that is not UTF-8) or `truncated`.
"""

import json
import logging
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from plimsoll.functions.paths import base_name
from plimsoll.schema import to_ddl
from plimsoll.sources import files
from plimsoll.sources.catalog import Catalog
from plimsoll.sources.msgpack.decode import (
    ABSENT,
    MapEntries,
    parse_arrow_type,
    convert,
    get_type_names,
)
from plimsoll.sources.msgpack.encode import Encoding, passthrough_encoding
from plimsoll.sources.msgpack.splits import (
    NON_RETRYABLE_ERRORS,
    error_to_fault,
    plan_splits,
)
from plimsoll.sources.msgpack.wire import KIND, MAP, NIL, Block

log = logging.getLogger(__name__)

RECORD_COLUMNS = {
    "kind": "string",
    "byte_offset": "bigint",
    "n_bytes": "bigint",
    "record": "binary",
    "keys": "array<string>",
    "value_kinds": "array<string>",
    "nil_keys": "array<string>",
    "unconverted_keys": "array<string>",
}

_SPLIT_COLUMNS = [
    "path",
    "byte_offset",
    "n_bytes",
    "first_pos",
    "file_fault",
    "file_good_bytes",
]
_BLOCK_BYTES = 4 << 20


@dataclass(frozen=True)
class ScanSpec:
    """Options for a scan. Filters and column pruning are applied before decoding.

    fields: case-sensitive map keys to decode into columns, with their types, including arrays and structs.
    columns: per-record metadata columns from `RECORD_COLUMNS`. `record` holds the raw bytes. `keys` are a
        map's distinct string keys in order, and `value_kinds` the types of their values. `nil_keys`
        are the `fields` explicitly set to nil, and `unconverted_keys` those that failed type conversion.
    value_type: decode the whole record into a `value` column of this type, for files of bare values.
    require: keep only maps that contain these keys, even if nil. None keeps every record.
    carry: catalog columns to pass through to each record.
    on_fault: `keep` the records before the fault, `reject` the whole file, or `fail` the job.
    report: a directory where tasks report faulty files; see `read_fault_report`.
        If unset, each task logs its fault count.
    """

    fields: dict[str, str] = field(default_factory=dict)
    columns: Sequence[str] = ()
    value_type: str | None = None
    require: Sequence[str] | None = None
    carry: Sequence[str] = ("file_name",)
    on_fault: str = "keep"
    report: str | None = None
    arrow_types: dict[str, pa.DataType] = field(
        default_factory=dict, init=False, repr=False
    )

    def __post_init__(self):
        if self.on_fault not in ("keep", "reject", "fail"):
            raise ValueError(
                f"on_fault must be keep, reject or fail, not {self.on_fault!r}"
            )
        self.arrow_types.update(
            {
                name: parse_arrow_type(name)
                for name in {*self.fields.values(), self.value_type} - {None}
            }
        )
        if conflicts := self.fields.keys() & {"pos", *self.columns, *self.carry}:
            raise ValueError(
                f"The scan has columns of its own named {', '.join(sorted(conflicts))}"
            )

    def output(self) -> dict[str, str]:
        """Return the names and types of the output columns, excluding the `carry` columns."""
        value = {"value": self.value_type} if self.value_type else {}
        return {
            "pos": "bigint",
            **value,
            **self.fields,
            **{name: RECORD_COLUMNS[name] for name in self.columns},
        }


def read_records(catalog: Catalog, scan: ScanSpec) -> DataFrame:
    """Return one row per record matching `scan`. `pos` is its zero-based index in the file before filtering."""
    return read_splits(plan_splits(catalog), scan)


def read_splits(splits: DataFrame, scan: ScanSpec) -> DataFrame:
    """Read byte ranges (rows from `plan_splits`, or file chunks) without repartitioning."""
    if "file_fault" not in splits.columns:
        splits = splits.withColumns(
            {"file_fault": lit(None).cast("string"), "file_good_bytes": lit(0)}
        )
    types = dict(splits.dtypes)
    schema = to_ddl({name: types[name] for name in scan.carry} | scan.output())
    return splits.select(*dict.fromkeys([*_SPLIT_COLUMNS, *scan.carry])).mapInArrow(
        partial(_read, scan), schema
    )


def split_copy_encoding(
    required_keys: Sequence[str] | None = None, report: str | None = None
) -> Encoding:
    """Return a sink encoding that copies the records of `plan_splits` rows within the task that reads them."""
    scan = ScanSpec(
        columns=["record"],
        require=required_keys,
        carry=["file_no", "part"],
        report=report,
    )
    return replace(
        passthrough_encoding(), columns=_SPLIT_COLUMNS, expand=partial(_read, scan)
    )


def count_split_records(splits: DataFrame, report: str | None = None) -> DataFrame:
    """Add each split's `n_records` and `n_maps`, plus its file's `fault` and the `good_bytes` preceding it."""

    def add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for framed in _frame_splits(batches, report):
            counts = {
                "n_records": np.bincount(
                    framed.split_no, minlength=framed.splits.num_rows
                ),
                "n_maps": np.bincount(
                    framed.split_no[framed.is_map], minlength=framed.splits.num_rows
                ),
                "fault": pa.array(framed.fault, pa.string()),
                "good_bytes": pa.array(framed.good_bytes, pa.int64()),
            }
            yield pa.record_batch(
                dict(zip(framed.splits.column_names, framed.splits.columns)) | counts
            )

    added_columns = {
        "n_records": "bigint",
        "n_maps": "bigint",
        "fault": "string",
        "good_bytes": "bigint",
    }
    return splits.mapInArrow(add_counts, to_ddl(dict(splits.dtypes) | added_columns))


def read_fault_report(spark: SparkSession, report: str) -> DataFrame:
    """Read and deduplicate the file faults that completed scans wrote to the `report` directory."""
    reader = spark.read.schema("path string, fault string, good_bytes bigint")
    faults_df = reader.json(
        [files.escape_glob(report)] if files.is_folder(report) else []
    )
    return faults_df.distinct().select(
        "path", base_name("path").alias("file_name"), "fault", "good_bytes"
    )


class _FramedSplits:
    """Several splits read into one block, with the offsets of every valid record."""

    def __init__(self, splits: pa.RecordBatch):
        rows = splits.select(_SPLIT_COLUMNS).to_pylist()
        contents, read_faults = zip(*map(_read_split, rows))
        self.splits = splits
        self.block = Block(b"".join(contents))
        self.fault, self.good_bytes = [], []

        split_offsets = np.cumsum([0, *map(len, contents)]).tolist()
        starts, stops, counts = [], [], []
        for row, read_fault, split_start, split_end in zip(
            rows, read_faults, split_offsets, split_offsets[1:]
        ):
            bounds, fault = self.block.frame(split_start, split_end)
            self.fault.append(row["file_fault"] or read_fault or fault)
            self.good_bytes.append(
                max(
                    row["file_good_bytes"],
                    row["byte_offset"] + bounds[-1] - split_start,
                )
            )
            starts += bounds[:-1]
            stops += bounds[1:]
            counts.append(len(bounds) - 1)

        self.starts = np.array(starts, np.int64)
        self.stops = np.array(stops, np.int64)
        self.is_map = KIND[self.block.bytes[self.starts]] == MAP
        self.split_no = np.repeat(np.arange(len(rows)), counts)
        first_record_idx = np.cumsum(counts) - counts
        self.pos = (
            np.arange(len(starts))
            + (splits["first_pos"].to_numpy() - first_record_idx)[self.split_no]
        )
        self.byte_offset = (
            self.starts
            + (splits["byte_offset"].to_numpy() - split_offsets[:-1])[self.split_no]
        )

    def faults(self) -> list[dict]:
        """Return a fault report entry for each split of a faulty file."""
        statuses = zip(self.splits["path"].to_pylist(), self.fault, self.good_bytes)
        return [
            {"path": path, "fault": fault, "good_bytes": good_bytes}
            for path, fault, good_bytes in statuses
            if fault
        ]


def _read(
    scan: ScanSpec, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for framed in _frame_splits(batches, scan.report):
        if scan.on_fault == "fail" and (faults := framed.faults()):
            raise ValueError(
                "{path} is {fault} at byte {good_bytes}".format(**faults[0])
            )
        yield _decode(framed, scan)


def _read_split(split: dict) -> tuple[bytes, str | None]:
    """Return a split's bytes and None, or empty bytes and the fault on a non-retryable read error."""
    try:
        return (
            files.read(split["path"], split["byte_offset"], split["n_bytes"])
            if split["n_bytes"]
            else b""
        ), None
    except NON_RETRYABLE_ERRORS as error:
        return b"", error_to_fault(error)


def _frame_splits(
    batches: Iterator[pa.RecordBatch], report: str | None
) -> Iterator[_FramedSplits]:
    """Read splits into blocks, find their record boundaries and report any faults.

    Small files share a block so that each vectorized operation covers thousands of records.
    """
    faults = []
    for batch in batches:
        sizes = batch["n_bytes"].to_numpy()
        _, start_rows, counts = np.unique(
            (np.cumsum(sizes) - sizes) // _BLOCK_BYTES,
            return_index=True,
            return_counts=True,
        )
        for start_row, count in zip(start_rows, counts):
            framed = _FramedSplits(batch.slice(start_row, count))
            faults += framed.faults()
            yield framed
    if faults and report:
        files.write_atomic(
            f"{report}/{uuid.uuid4().hex}.json",
            "\n".join(map(json.dumps, faults)).encode(),
        )
    elif faults:
        log.warning(
            "This task met %d faulty files, the first being %s", len(faults), faults[0]
        )


def _prefilter_records(framed: _FramedSplits, scan: ScanSpec) -> np.ndarray:
    """Return the indices of candidate records to decode.

    A substring match is a safe prefilter: a record can only have a key if its bytes contain the key's name.
    """
    mask = framed.is_map | (scan.require is None)
    if scan.on_fault == "reject":
        mask &= np.array([fault is None for fault in framed.fault])[framed.split_no]
    candidates = np.flatnonzero(mask)
    if scan.require:
        records = framed.block.slices(
            framed.starts[candidates], framed.stops[candidates]
        )
        candidates = candidates[
            np.asarray(pc.match_substring(records, max(scan.require, key=len)))
        ]
    return candidates


def _decode(framed: _FramedSplits, scan: ScanSpec) -> pa.RecordBatch:
    block = framed.block
    candidates = _prefilter_records(framed, scan)
    key_names = list(dict.fromkeys([*scan.fields, *(scan.require or ())]))
    needs_keys = "keys" in scan.columns or "value_kinds" in scan.columns
    entries = (
        MapEntries(block, framed.starts[candidates])
        if key_names or needs_keys
        else None
    )
    value_offsets = entries.find(key_names) if key_names else {}

    has_required_keys = np.ones(len(candidates), bool)
    for name in scan.require or ():
        has_required_keys &= value_offsets[name] != ABSENT
    selected = candidates[has_required_keys]
    starts = framed.starts[selected]
    stops = framed.stops[selected]

    arrays = {
        "pos": framed.pos[selected],
        "byte_offset": framed.byte_offset[selected],
        "n_bytes": stops - starts,
    }
    arrays |= {
        name: framed.splits[name].take(framed.split_no[selected]) for name in scan.carry
    }
    if scan.value_type:
        arrays["value"] = convert(block, starts, scan.arrow_types[scan.value_type])
    if "kind" in scan.columns:
        arrays["kind"] = get_type_names(block, starts)
    if "record" in scan.columns:
        arrays["record"] = block.slices(starts, stops)
    if needs_keys:
        map_indices = pa.array(
            np.flatnonzero(has_required_keys), mask=~framed.is_map[selected]
        )
        arrays["keys"], arrays["value_kinds"] = (
            lists.take(map_indices) for lists in entries.keys_and_kinds()
        )
    field_offsets = {
        name: value_offsets[name][has_required_keys] for name in scan.fields
    }
    arrays |= {
        name: convert(block, offsets, scan.arrow_types[scan.fields[name]])
        for name, offsets in field_offsets.items()
    }
    for column, match_nil in (("nil_keys", True), ("unconverted_keys", False)):
        if column in scan.columns:
            flags = {
                name: np.asarray(arrays[name].is_null())
                & (offsets != ABSENT)
                & ((KIND[block.bytes[offsets]] == NIL) == match_nil)
                for name, offsets in field_offsets.items()
            }
            arrays[column] = _flags_to_name_lists(flags, len(selected))
    return pa.record_batch(
        {name: arrays[name] for name in (*scan.carry, *scan.output())}
    )


def _flags_to_name_lists(flags: dict[str, np.ndarray], n_rows: int) -> pa.Array:
    row_indices, name_indices = np.nonzero(
        np.array(list(flags.values())).reshape(len(flags), n_rows).T
    )
    offsets = np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.array(list(flags), pa.string()).take(name_indices)
    )
