"""Decode well-formed MessagePack records into Arrow columns."""

import json
import struct
from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from plimsoll.sources.msgpack import wire
from plimsoll.sources.msgpack.wire import KIND, LENGTH, WIDTH, Block

COLUMN_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "binary": pa.binary(),
}
ABSENT = -1

_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
_INTEGER_PATTERN = r"^[+-]?0*[0-9]{1,19}(\.0+)?$"


class MapEntries:
    """An index of the top-level entries, in file order, of the records at `starts`. Non-map records have no entries."""

    def __init__(self, block: Block, starts: np.ndarray):
        self.block, self.n_records = block, len(starts)
        at, n_children = block.step(starts)
        remaining = np.where(KIND[block.bytes[starts]] == wire.MAP, n_children // 2, 0)
        self.record = np.repeat(np.arange(self.n_records), remaining)
        self.key_at, self.value_at = np.empty((2, len(self.record)), np.int64)
        entry_idx = np.cumsum(remaining) - remaining
        while (has_more := remaining > 0).any():
            at = at[has_more]
            entry_idx = entry_idx[has_more]
            remaining = remaining[has_more]
            value_offsets = block.skip(at)
            self.key_at[entry_idx], self.value_at[entry_idx] = at, value_offsets
            at = block.skip(value_offsets)
            entry_idx = entry_idx + 1
            remaining = remaining - 1

        format_bytes = block.bytes.take(self.key_at)
        self.named = np.flatnonzero(KIND.take(format_bytes) == wire.STRING)
        names = block.slices(
            (self.key_at + 1 + WIDTH.take(format_bytes))[self.named],
            self.value_at[self.named],
        )
        encoded = names.view(pa.string()).dictionary_encode()
        self.names = encoded.dictionary
        self.name_no = encoded.indices.to_numpy()

    def matching(self, keys: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of entries whose key is in `keys`, and the index of each matched key in `keys`."""
        key_idx = (
            pc.index_in(self.names, pa.array(keys, pa.string()))
            .fill_null(ABSENT)
            .to_numpy()
            .take(self.name_no)
        )
        return self.named[key_idx != ABSENT], key_idx[key_idx != ABSENT]

    def find(self, keys: list[str]) -> dict[str, np.ndarray]:
        """For each key, return the offset of its last value in each record, or `ABSENT` if it is missing."""
        entry_idx, key_idx = self.matching(keys)
        offsets = np.full(len(keys) * self.n_records, ABSENT)
        np.maximum.at(
            offsets,
            key_idx.astype(np.int64) * self.n_records + self.record[entry_idx],
            self.value_at[entry_idx],
        )
        return dict(zip(keys, offsets.reshape(len(keys), self.n_records)))

    def keys_and_kinds(self) -> tuple[pa.Array, pa.Array]:
        """Return each record's distinct string keys in code point order, and the type name of each key's last value."""
        rank = pc.rank(self.names).to_numpy().astype(np.int64)
        sort_key = self.record[self.named] * (len(rank) + 1) + rank[self.name_no]
        order = np.argsort(sort_key, kind="stable")
        last_idx = order[np.diff(sort_key[order], append=-1) != 0]
        entry_idx = self.named[last_idx]
        offsets = np.searchsorted(
            self.record[entry_idx], np.arange(self.n_records + 1)
        ).astype(np.int32)
        keys = self.names.take(self.name_no[last_idx])
        type_names = get_type_names(self.block, self.value_at[entry_idx])
        return pa.ListArray.from_arrays(offsets, keys), pa.ListArray.from_arrays(
            offsets, type_names
        )


def get_type_names(block: Block, at: np.ndarray) -> pa.Array:
    """Return the MessagePack type name of the value at each offset."""
    return pa.array(wire.KINDS).take(KIND[block.bytes[at]])


def parse_arrow_type(column_type: str) -> pa.DataType:
    """Parse a SQL type name into an Arrow type. Supports `COLUMN_TYPES` and arbitrarily nested arrays and structs of them."""
    is_nested = column_type.lower().startswith(("array<", "struct<"))
    target = (
        to_arrow_type(DataType.fromDDL(column_type))
        if is_nested
        else COLUMN_TYPES.get(column_type, pa.null())
    )
    types_to_check = [target]
    for data_type in types_to_check:
        if pa.types.is_list(data_type) or pa.types.is_struct(data_type):
            types_to_check += [
                data_type.field(i).type for i in range(data_type.num_fields)
            ]
        elif data_type not in COLUMN_TYPES.values():
            raise ValueError(
                f"Values convert to {', '.join(COLUMN_TYPES)}, arrays and structs, not to {column_type}"
            )
    return target


def convert(block: Block, at: np.ndarray, column_type: str | pa.DataType) -> pa.Array:
    """Decode the values at ascending offsets into a typed column. Absent, nil or unconvertible values become null.

    String columns accept strings, numbers and booleans. Numeric columns accept numbers and plain decimal
    strings; integer types require whole, in-range values. Binary, array and struct columns accept only
    binaries, arrays and maps respectively. Nested values are converted by the same rules.
    """
    target = COLUMN_TYPES[column_type] if isinstance(column_type, str) else column_type
    format_bytes = block.bytes[at]
    wire_types = np.where(at == ABSENT, wire.NIL, KIND[format_bytes])
    for is_target, expected_wire_type, decoder in (
        (pa.types.is_binary, wire.BINARY, _decode_payloads),
        (pa.types.is_list, wire.ARRAY, _decode_lists),
        (pa.types.is_struct, wire.MAP, _decode_structs),
    ):
        if is_target(target):
            type_matches = wire_types == expected_wire_type
            return decoder(block, at[type_matches], target).take(
                pa.array(np.cumsum(type_matches) - 1, mask=~type_matches)
            )
    decoders = [
        (wire_types == wire.STRING, _decode_payloads),
        (
            wire_types == wire.BOOLEAN,
            lambda block, at: pa.array(block.bytes[at] == 0xC3),
        ),
        ((wire_types == wire.INTEGER) & (format_bytes != 0xCF), _decode_integers),
        (
            (wire_types == wire.INTEGER) & (format_bytes == 0xCF),
            lambda block, at: pa.array(block.words[at + 1].astype(np.uint64)),
        ),
        (wire_types == wire.FLOAT, _decode_floats),
    ]
    chunks = [pa.nulls(1, target)]
    take_idx = np.zeros(len(at), np.int64)
    n_values = 1
    for mask, decoder in decoders:
        if mask.any():
            chunks.append(_cast_or_null(decoder(block, at[mask]), target))
            take_idx[mask] = np.arange(n_values, n_values + len(chunks[-1]))
            n_values += len(chunks[-1])
    return pa.concat_arrays(chunks).take(take_idx)


def decode_as_text(record: bytes) -> str:
    """Render a record in JSON notation for display. Binary and extension values are shown in hex."""

    def format_scalar(value: Any) -> str:
        return json.dumps(
            f"0x{value.hex()}" if isinstance(value, bytes) else value,
            ensure_ascii=False,
        )

    def format_map(items: list[str]) -> str:
        return "{" + ", ".join(map(": ".join, zip(items[::2], items[1::2]))) + "}"

    return _decode_record(
        record, format_scalar, lambda items: "[" + ", ".join(items) + "]", format_map
    )


def decode_as_object(record: bytes) -> Any:
    """Decode a record into dicts, lists and scalars. Extension values become bytes and non-scalar keys become strings."""

    def build_map(items: list) -> dict:
        return dict(
            zip(
                (
                    str(key) if isinstance(key, (list, dict)) else key
                    for key in items[::2]
                ),
                items[1::2],
            )
        )

    return _decode_record(record, lambda value: value, list, build_map)


def _decode_record(
    record: bytes, build_scalar: Callable, build_array: Callable, build_map: Callable
) -> Any:
    """Decode a record bottom-up, using an explicit stack to support any nesting depth."""
    stack, offset = [], 0
    while True:
        format_byte = record[offset]
        wire_type = KIND[format_byte]
        payload_start = offset + 1 + int(WIDTH[format_byte])
        length = int(LENGTH[format_byte]) + int.from_bytes(
            record[offset + 1 : payload_start]
        )
        if wire_type in (wire.MAP, wire.ARRAY):
            stack.append(
                (build_map, 2 * length, [])
                if wire_type == wire.MAP
                else (build_array, length, [])
            )
            offset = payload_start
        else:
            offset = payload_start + length
            stack.append(
                (
                    lambda values: build_scalar(values[0]),
                    1,
                    [_decode_scalar(format_byte, record[payload_start:offset])],
                )
            )
        while len(stack[-1][2]) == stack[-1][1]:
            build, _, items = stack.pop()
            if not stack:
                return build(items)
            stack[-1][2].append(build(items))


def _decode_scalar(format_byte: int, payload: bytes) -> Any:
    match KIND[format_byte]:
        case wire.INTEGER:
            return int.from_bytes(payload or [format_byte], signed=format_byte >= 0xD0)
        case wire.FLOAT:
            return struct.unpack(">f" if len(payload) == 4 else ">d", payload)[0]
        case wire.STRING:
            return payload.decode()
        case wire.BOOLEAN:
            return format_byte == 0xC3
        case wire.NIL:
            return None
    return payload


def _decode_payloads(
    block: Block, at: np.ndarray, target: pa.DataType = pa.string()
) -> pa.Array:
    return block.slices(at + 1 + WIDTH[block.bytes[at]], block.step(at)[0]).view(target)


def _decode_lists(block: Block, at: np.ndarray, target: pa.ListType) -> pa.Array:
    at, remaining = block.step(at)
    list_offsets = np.append(0, np.cumsum(remaining))
    element_offsets = np.empty(list_offsets[-1], np.int64)
    element_idx = list_offsets[:-1]
    while (has_more := remaining > 0).any():
        at = at[has_more]
        element_idx = element_idx[has_more]
        remaining = remaining[has_more]
        element_offsets[element_idx] = at
        at = block.skip(at)
        element_idx = element_idx + 1
        remaining = remaining - 1
    return pa.ListArray.from_arrays(
        list_offsets.astype(np.int32),
        convert(block, element_offsets, target.value_type),
        target,
    )


def _decode_structs(block: Block, at: np.ndarray, target: pa.StructType) -> pa.Array:
    value_offsets = MapEntries(block, at).find(target.names)
    columns = [
        convert(block, value_offsets[field.name], field.type) for field in target
    ]
    return pa.StructArray.from_arrays(columns, fields=target.fields)


def _decode_integers(block: Block, at: np.ndarray) -> pa.Array:
    format_bytes = block.bytes[at]
    width = np.maximum(LENGTH[format_bytes], 1)
    signed = block.words[at + 1].astype(np.int64) >> (64 - 8 * width)
    unsigned = block.unsigned(at + 1, width).astype(np.int64)
    return pa.array(
        np.select(
            [LENGTH[format_bytes] == 0, format_bytes >= 0xD0],
            [format_bytes.view(np.int8), signed],
            unsigned,
        )
    )


def _decode_floats(block: Block, at: np.ndarray) -> pa.Array:
    bits = block.words[at + 1].astype(np.uint64)
    float32_values = (bits >> np.uint64(32)).astype(np.uint32).view(np.float32)
    with np.errstate(invalid="ignore"):
        return pa.array(
            np.where(block.bytes[at] == 0xCA, float32_values, bits.view(np.float64))
        )


def _cast_or_null(values: pa.Array, target: pa.DataType) -> pa.Array:
    if values.type == target:
        return values
    if target == pa.string():
        strings = values.cast(target)
        return (
            pc.replace_substring_regex(strings, r"^(-?[0-9]+)$", r"\1.0")
            if values.type == pa.float64()
            else strings
        )
    if pa.bool_() in (values.type, target):
        return pa.nulls(len(values), target)
    if pa.types.is_floating(target):
        return (
            _null_unless_matches(values, _DECIMAL_PATTERN)
            if values.type == pa.string()
            else values
        ).cast(target, safe=False)
    limit = 2 ** (target.bit_width - 1)
    if values.type == pa.string():
        integers = (
            digits and int(digits.partition(".")[0])
            for digits in _null_unless_matches(values, _INTEGER_PATTERN).to_pylist()
        )
        return pa.array(
            [n if n is not None and -limit <= n < limit else None for n in integers],
            target,
        )
    numbers = values.to_numpy()
    is_castable = (
        (numbers >= -limit) & (numbers < limit) & (np.floor(numbers) == numbers)
    )
    return pa.array(
        np.where(is_castable, numbers, 0).astype(target.to_pandas_dtype()),
        mask=~is_castable,
    )


def _null_unless_matches(strings: pa.Array, pattern: str) -> pa.Array:
    return pc.if_else(
        pc.match_substring_regex(strings, pattern),
        strings,
        pa.scalar(None, pa.string()),
    )
