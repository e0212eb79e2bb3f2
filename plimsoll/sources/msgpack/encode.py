"""Encode rows as MessagePack records in the most compact format. Used by the sink's tasks."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plimsoll.sources.msgpack.decode import MapEntries
from plimsoll.sources.msgpack.wire import Block

# Number and length formats from the MessagePack specification, as (minimum value, format byte,
# number of following bytes). If no bytes follow, the value is stored in the format byte.
_INTEGER_FORMATS = [
    (-(2**63), 0xD3, 8),
    (-(2**31), 0xD2, 4),
    (-(2**15), 0xD1, 2),
    (-(2**7), 0xD0, 1),
    (-32, 0x00, 0),
    (2**7, 0xCC, 1),
    (2**8, 0xCD, 2),
    (2**16, 0xCE, 4),
    (2**32, 0xCF, 8),
]
_FLOAT_FORMATS = [(-(2**63), 0xCB, 8)]
_BOOLEAN_FORMATS = [(0, 0xC2, 0)]
_STRING_FORMATS = [(0, 0xA0, 0), (32, 0xD9, 1), (2**8, 0xDA, 2), (2**16, 0xDB, 4)]
_BINARY_FORMATS = [(0, 0xC4, 1), (2**8, 0xC5, 2), (2**16, 0xC6, 4)]
_ARRAY_FORMATS = [(0, 0x90, 0), (16, 0xDC, 2), (2**16, 0xDD, 4)]
_MAP_FORMATS = [(0, 0x80, 0), (16, 0xDE, 2), (2**16, 0xDF, 4)]
_NIL = b"\xc0"


@dataclass(frozen=True)
class SummarySpec:
    """`summarize` aggregates the rows being written into a few rows of `schema`, which the sink reports per file."""

    schema: str
    summarize: Callable[[pa.RecordBatch], pa.Table]


@dataclass(frozen=True)
class Encoding:
    """`encode` converts a batch of `columns` into `record` and the `counts`, which the sink sums per file.

    If one row represents multiple records, `expand` first converts the input batches into those that `encode` expects.
    """

    columns: Sequence[str]
    encode: Callable[[pa.RecordBatch], dict]
    counts: Sequence[str] = ()
    expand: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter
    tally: SummarySpec | None = None


def passthrough_encoding() -> Encoding:
    """Return an encoding that writes the bytes in the `record` column unchanged."""
    return Encoding(["record"], lambda batch: {"record": batch["record"]})


def value_encoding(column: str) -> Encoding:
    """Return an encoding that writes each scalar, array or struct as one record. Structs become maps and nulls become nil."""
    return Encoding([column], lambda batch: {"record": encode_values(batch[column])})


def message_encoding(fields: Sequence[str]) -> Encoding:
    """Return an encoding that writes each message as a map of only the `fields` present in it, including explicit nils."""

    def encode(batch: pa.RecordBatch) -> dict:
        has_value = np.array([np.asarray(batch[name].is_valid()) for name in fields])
        field_idx = pc.index_in(batch["nil_keys"].flatten(), pa.array(fields))
        row_idx = pc.list_parent_indices(batch["nil_keys"]).filter(field_idx.is_valid())
        is_present = has_value.copy()
        is_present[field_idx.drop_null().to_numpy(), row_idx.to_numpy()] = True
        parts = [_encode_headers(_MAP_FORMATS, is_present.sum(axis=0))]
        for name, key, row_mask in zip(
            fields, encode_values(pa.array(fields)), is_present
        ):
            # Fields are sparse, so encode only the values present and scatter them back to their rows.
            entries = pa.concat_arrays(
                [
                    pa.array([b""]),
                    _concat(key, encode_values(batch[name].filter(row_mask))),
                ]
            )
            parts.append(entries.take(np.cumsum(row_mask) * row_mask))
        return {
            "record": _concat(*parts),
            "n_pairs": is_present.sum(axis=0),
            "n_nil": (is_present & ~has_value).sum(axis=0),
        }

    return Encoding([*fields, "nil_keys"], encode, ["n_pairs", "n_nil"])


def upsert_encoding(column_to_key: dict[str, str]) -> Encoding:
    """Return an encoding that upserts each column into the `record` map under its key. Other entries keep their bytes."""

    def encode(batch: pa.RecordBatch) -> dict:
        updates = pa.StructArray.from_arrays(
            [batch[column] for column in column_to_key], list(column_to_key.values())
        )
        return {"record": upsert_map_entries(batch["record"], updates)}

    return Encoding(["record", *column_to_key], encode)


def encode_values(values: pa.Array) -> pa.Array:
    """Encode each value as one MessagePack record."""
    data_type = values.type
    if pa.types.is_boolean(data_type):
        encoded = _encode_headers(_BOOLEAN_FORMATS, _to_int64_array(values))
    elif pa.types.is_integer(data_type):
        encoded = _encode_headers(_INTEGER_FORMATS, _to_int64_array(values))
    elif pa.types.is_floating(data_type):
        encoded = _encode_headers(
            _FLOAT_FORMATS, _to_int64_array(values.cast(pa.float64()).view(pa.int64()))
        )
    elif data_type in (pa.string(), pa.large_string(), pa.binary(), pa.large_binary()):
        formats = (
            _STRING_FORMATS
            if data_type in (pa.string(), pa.large_string())
            else _BINARY_FORMATS
        )
        encoded = _concat(
            _encode_headers(formats, _to_int64_array(pc.binary_length(values))),
            values.cast(pa.binary()),
        )
    elif pa.types.is_list(data_type):
        lengths = _to_int64_array(values.value_lengths())
        encoded = _concat(
            _encode_headers(_ARRAY_FORMATS, lengths),
            _concat_groups(encode_values(values.flatten()), lengths),
        )
    elif pa.types.is_struct(data_type):
        encoded = _concat(
            _encode_headers(_MAP_FORMATS, np.full(len(values), data_type.num_fields)),
            *_encode_map_entries(values),
        )
    else:
        raise TypeError(
            f"MessagePack has no encoding for {data_type}; cast the column first."
        )
    return (
        pc.if_else(values.is_valid(), encoded, _NIL) if values.null_count else encoded
    )


def upsert_map_entries(records: pa.Array, updates: pa.Array) -> pa.Array:
    """Upsert the fields of each struct in `updates` into the corresponding map, replacing entries with the same key."""
    lengths = _to_int64_array(pc.binary_length(records))
    block = Block(concat_records(records))
    entries = MapEntries(block, np.cumsum(lengths) - lengths)
    is_retained = np.ones(len(entries.record), bool)
    is_retained[entries.matching([field.name for field in updates.type])[0]] = False
    n_retained = np.bincount(entries.record[is_retained], minlength=len(records))
    retained_entries = _concat_groups(
        block.slices(
            entries.key_at[is_retained], block.skip(entries.value_at[is_retained])
        ),
        n_retained,
    )
    return _concat(
        _encode_headers(_MAP_FORMATS, n_retained + updates.type.num_fields),
        retained_entries,
        *_encode_map_entries(updates),
    )


def concat_records(records: pa.Array) -> bytes:
    """Concatenate records into a single byte string, as stored in a file."""
    return _concat_groups(records.cast(pa.binary()), np.array([len(records)]))[
        0
    ].as_py()


def _encode_map_entries(structs: pa.Array) -> list[pa.Array]:
    keys = encode_values(pa.array([field.name for field in structs.type], pa.string()))
    return [
        _concat(key, encode_values(column))
        for key, column in zip(keys, structs.flatten())
    ]


def _encode_headers(
    formats: list[tuple[int, int, int]], numbers: np.ndarray
) -> pa.Array:
    min_values, format_bytes, width = (np.array(column) for column in zip(*formats))
    format_idx = np.searchsorted(min_values, numbers, side="right") - 1
    format_bytes = format_bytes[format_idx]
    width = width[format_idx]
    headers = np.empty((len(numbers), 9), np.uint8)
    headers[:, 0] = np.where(width == 0, format_bytes + numbers, format_bytes) & 0xFF
    headers[:, 1:] = (
        (numbers << (64 - 8 * width) % 64).astype(">i8").view(np.uint8).reshape(-1, 8)
    )
    max_length = 1 + width.max(initial=0)
    content = headers[:, :max_length][np.arange(max_length) <= width[:, None]]
    offsets = np.append(0, np.cumsum(1 + width)).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(numbers), [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    )


def _to_int64_array(values: pa.Array) -> np.ndarray:
    return values.cast(pa.int64()).fill_null(0).to_numpy()


def _concat(*parts: pa.Array | pa.Scalar) -> pa.Array:
    return pc.binary_join_element_wise(*parts, b"")


def _concat_groups(parts: pa.Array, group_sizes: np.ndarray) -> pa.Array:
    offsets = np.append(0, np.cumsum(group_sizes)).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(offsets, parts), b"")
