"""Parse the MessagePack wire format to find value boundaries and detect invalid or truncated data."""

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa

KINDS = (
    "map",
    "array",
    "string",
    "binary",
    "integer",
    "float",
    "boolean",
    "nil",
    "extension",
)
MAP, ARRAY, STRING, BINARY, INTEGER, FLOAT, BOOLEAN, NIL, EXTENSION, UNUSED = range(10)

# Indexed by format byte (0x00 to 0xff), following the MessagePack specification: the value type,
# the width of its length field, and the implicit length added to that field.
_FORMATS = (
    [(INTEGER, 0, 0)] * 128
    + [(MAP, 0, length) for length in range(16)]
    + [(ARRAY, 0, length) for length in range(16)]
    + [(STRING, 0, length) for length in range(32)]
    + [(NIL, 0, 0), (UNUSED, 0, 0), (BOOLEAN, 0, 0), (BOOLEAN, 0, 0)]
    + [(BINARY, width, 0) for width in (1, 2, 4)]
    + [(EXTENSION, width, 1) for width in (1, 2, 4)]
    + [(FLOAT, 0, length) for length in (4, 8)]
    + [(INTEGER, 0, length) for length in (1, 2, 4, 8)] * 2
    + [(EXTENSION, 0, 1 + length) for length in (1, 2, 4, 8, 16)]
    + [(STRING, width, 0) for width in (1, 2, 4)]
    + [(ARRAY, width, 0) for width in (2, 4)]
    + [(MAP, width, 0) for width in (2, 4)]
    + [(INTEGER, 0, 0)] * 32
)
KIND, WIDTH, LENGTH = (np.array(column) for column in zip(*_FORMATS))
_CHILDREN_PER_LENGTH_UNIT = np.select([KIND == MAP, KIND == ARRAY], [2, 1], 0)
_BYTES_PER_LENGTH_UNIT = (_CHILDREN_PER_LENGTH_UNIT == 0).astype(np.int64)
_CHILD_COUNTS = LENGTH * _CHILDREN_PER_LENGTH_UNIT
_STEP_BYTES = 1 + WIDTH + LENGTH * _BYTES_PER_LENGTH_UNIT
_HAS_LENGTH_FIELD = WIDTH > 0

# Fast path: nearly all messages are maps from short ASCII keys to numbers, booleans, nil and ASCII
# strings. A regex validates such a message several times faster than a loop over its values.
_FIXSTR_PATTERN = "|".join(
    rf"\x{0xA0 + length:x}[\x00-\x7f]{{{length}}}+" for length in range(32)
)
_STR8_PATTERN = "|".join(
    rf"\x{length:x}[\x00-\x7f]{{{length}}}+" for length in range(32, 160)
)
_NUMBER_PATTERN = "|".join(
    rf"\x{format_byte:x}" + "." * _FORMATS[format_byte][2]
    for format_byte in range(0xCA, 0xD4)
)
_SINGLE_BYTE_PATTERN = r"[\x00-\x7f\xc0\xc2\xc3\xe0-\xff]"
_FLAT_ENTRY_PATTERN = rf"(?:{_FIXSTR_PATTERN})(?:{_SINGLE_BYTE_PATTERN}|{_NUMBER_PATTERN}|{_FIXSTR_PATTERN}|\xd9(?:{_STR8_PATTERN}))"
_FLAT_MAP_MATCHERS: dict[int, Callable] = {}


class DecodeError(Exception):
    """Raised when bytes are not a valid MessagePack value. The message is `invalid` or `truncated`."""


class Block:
    """A buffer of MessagePack values, with operations vectorized over arrays of offsets."""

    def __init__(self, content: bytes):
        self.size = len(content)
        # Pad the buffer so that an 8-byte read at any offset stays in bounds.
        self.content = content + bytes(16)
        self.bytes = np.frombuffer(self.content, np.uint8)
        self.words = np.ndarray((self.size + 9,), ">u8", self.content, strides=(1,))

    def unsigned(self, offsets: np.ndarray, width: np.ndarray) -> np.ndarray:
        """Read big-endian unsigned integers of 1 to 8 bytes at the given offsets."""
        return self.words[offsets] >> (64 - 8 * width).astype(np.uint64)

    def step(self, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Advance each offset past one scalar or container header. Return the next offsets and child counts."""
        format_bytes = self.bytes.take(offsets).astype(np.intp)
        next_offsets = offsets + _STEP_BYTES.take(format_bytes)
        child_counts = _CHILD_COUNTS.take(format_bytes)
        length_prefixed = np.flatnonzero(_HAS_LENGTH_FIELD.take(format_bytes))
        if length_prefixed.size:
            format_bytes = format_bytes[length_prefixed]
            length = self.unsigned(
                offsets[length_prefixed] + 1, WIDTH[format_bytes]
            ).astype(np.int64)
            next_offsets[length_prefixed] += (
                length * _BYTES_PER_LENGTH_UNIT[format_bytes]
            )
            child_counts[length_prefixed] = (
                length * _CHILDREN_PER_LENGTH_UNIT[format_bytes]
            )
        return next_offsets, child_counts

    def skip(self, offsets: np.ndarray) -> np.ndarray:
        """Return the end offsets of the values at `offsets`, which must already be validated."""
        ends, pending = self.step(offsets)
        unfinished = np.flatnonzero(pending)
        while unfinished.size:
            ends[unfinished], child_counts = self.step(ends[unfinished])
            pending[unfinished] += child_counts - 1
            unfinished = unfinished[pending[unfinished] > 0]
        return ends

    def slices(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Return the given byte ranges as a binary array. Ranges must be ascending and non-overlapping."""
        offsets = np.append(np.column_stack([starts, stops]), self.size).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.content)]
        return pa.Array.from_buffers(pa.binary(), 2 * len(starts), buffers).take(
            np.arange(0, 2 * len(starts), 2)
        )

    def frame(self, start: int, stop: int) -> tuple[list[int], str | None]:
        """Return the boundaries of the valid records from `start` to `stop`, and any fault that ended parsing."""
        content = self.content
        bounds = [start]
        offset = start
        try:
            while offset < stop:
                kind, width, length = _FORMATS[content[offset]]
                flat_match = kind == MAP and _get_flat_map_matcher(
                    content[offset + width] if width else length
                )(content, offset, stop)
                offset = flat_match.end() if flat_match else self._walk(offset, stop)
                bounds.append(offset)
        except DecodeError as error:
            return bounds, str(error)
        return bounds, None

    def _walk(self, offset: int, stop: int) -> int:
        """Validate one value of any type, including nested values, and return its end offset."""
        pending = 1
        while pending:
            if offset >= stop:
                raise DecodeError("truncated")
            kind, width, length = _FORMATS[self.content[offset]]
            if kind == UNUSED:
                raise DecodeError("invalid")
            payload_start = offset + 1 + width
            if width:
                length += int.from_bytes(
                    self.content[offset + 1 : payload_start], "big"
                )
            if kind in (MAP, ARRAY):
                offset = payload_start
                pending = pending + length * (2 if kind == MAP else 1)
            else:
                offset = payload_start + length
            if offset > stop:
                raise DecodeError("truncated")
            if kind == STRING:
                try:
                    self.content[payload_start:offset].decode()
                except UnicodeDecodeError:
                    raise DecodeError("invalid") from None
            pending -= 1
        return offset


def _get_flat_map_matcher(n_entries: int) -> Callable:
    """Return the cached regex `match` method for a valid flat map of `n_entries` entries (fewer than 256)."""
    if n_entries not in _FLAT_MAP_MATCHERS:
        header = (
            rf"\x{0x80 + n_entries:x}"
            if n_entries < 16
            else rf"\xde\x00\x{n_entries:x}"
        )
        _FLAT_MAP_MATCHERS[n_entries] = re.compile(
            rf"{header}(?:{_FLAT_ENTRY_PATTERN}){{{n_entries}}}+".encode(), re.DOTALL
        ).match
    return _FLAT_MAP_MATCHERS[n_entries]
