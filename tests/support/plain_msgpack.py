"""A non-vectorized reference MessagePack codec, used to verify the columnar implementation."""

import datetime
import io
import math
import re
import struct
from dataclasses import dataclass

import numpy as np

from plimsoll.schema import DRAUGHT_COLUMNS

_NUMBER_FORMATS = dict(zip(range(0xCA, 0xD4), "fdBHIQbhiq"))
_LENGTH_PREFIXED_FORMATS = {
    **{0xC4 + n: ("binary", fmt) for n, fmt in enumerate("BHI")},
    **{0xC7 + n: ("extension", fmt) for n, fmt in enumerate("BHI")},
    **{0xD9 + n: ("string", fmt) for n, fmt in enumerate("BHI")},
    **{0xDC + n: ("array", fmt) for n, fmt in enumerate("HI")},
    **{0xDE + n: ("map", fmt) for n, fmt in enumerate("HI")},
}


class Pairs(tuple):
    """A map stored as key-value pairs, allowing duplicate keys and keys of any type."""


class Extension(bytes):
    """The type byte and payload of a MessagePack extension value."""


class PreEncoded(bytes):
    """Bytes that `pack` emits unchanged, so tests can force a specific encoding."""


KINDS = {
    Pairs: "map",
    list: "array",
    str: "string",
    bytes: "binary",
    int: "integer",
    float: "float",
    bool: "boolean",
    type(None): "nil",
    Extension: "extension",
}


@dataclass
class Record:
    file_name: str
    pos: int
    offset: int
    raw: bytes
    value: object

    @property
    def fields(self) -> dict | None:
        return (
            {key: value for key, value in self.value if type(key) is str}
            if type(self.value) is Pairs
            else None
        )

    def has(self, *keys: str) -> bool:
        return self.fields is not None and self.fields.keys() >= set(keys)

    def get(self, key: str, column_type: str = "string"):
        return cast_value((self.fields or {}).get(key), column_type)


def pack(value) -> bytes:
    """Serialize a value using its shortest encoding. Floats always use 64 bits."""
    if type(value) is PreEncoded:
        return bytes(value)
    if value is None or type(value) is bool:
        return {None: b"\xc0", False: b"\xc2", True: b"\xc3"}[value]
    if type(value) is float:
        return b"\xcb" + struct.pack(">d", value)
    if type(value) is int:
        return (
            struct.pack("b", value)
            if -32 <= value < 128
            else _pack_shortest(value, list(_NUMBER_FORMATS.items())[2:])
        )
    if type(value) is dict:
        value = Pairs(value.items())
    kind = KINDS[type(value)]
    if kind in ("map", "array"):
        children = (
            value if kind == "array" else [item for pair in value for item in pair]
        )
        size = len(value)
        payload = b"".join(map(pack, children))
    else:
        payload = value.encode() if kind == "string" else bytes(value)
        size = len(payload) - (kind == "extension")
    fix_marker, fix_limit = {
        "map": (0x80, 16),
        "array": (0x90, 16),
        "string": (0xA0, 32),
    }.get(kind, (0, 0))
    formats = [
        (marker, fmt)
        for marker, (name, fmt) in _LENGTH_PREFIXED_FORMATS.items()
        if name == kind
    ]
    return (
        bytes([fix_marker + size])
        if size < fix_limit
        else _pack_shortest(size, formats)
    ) + payload


def unpack_file(
    content: bytes | None, file_name: str = ""
) -> tuple[list[Record], str | None]:
    """Decode up to the first error and return the records with the error type, or None if there was no error."""
    if content is None:
        return [], "missing"
    stream, records = io.BytesIO(content), []
    while (offset := stream.tell()) < len(content):
        try:
            value = _unpack(stream)
        except EOFError:
            return records, "truncated"
        except ValueError:
            return records, "invalid"
        records.append(
            Record(
                file_name, len(records), offset, content[offset : stream.tell()], value
            )
        )
    return records, None


def cast_value(value, column_type: str):
    if column_type == "string":
        if type(value) is bool:
            return str(value).lower()
        return str(value) if type(value) in (str, int, float) else None
    if type(value) is str and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", value):
        value = float(value)
    if type(value) not in (int, float):
        return None
    if column_type == "int":
        return (
            int(value)
            if math.isfinite(value)
            and value == int(value)
            and -(2**31) <= value < 2**31
            else None
        )
    with np.errstate(over="ignore"):
        return float(np.float32(value) if column_type == "float" else value)


def parse_timestamp(text: str | None) -> datetime.datetime | None:
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?",
        text or "",
        re.ASCII,
    ):
        return None
    try:
        parsed = datetime.datetime.fromisoformat(text)
    except ValueError:
        return None
    parsed = parsed.replace(tzinfo=parsed.tzinfo or datetime.UTC)
    in_range = 1970 <= parsed.year <= 2099 and abs(
        parsed.utcoffset()
    ) <= datetime.timedelta(hours=18)
    return parsed.astimezone(datetime.UTC) if in_range and text[11:13] != "24" else None


def draught_row(record: Record) -> dict:
    row = {
        name: record.get(name, column_type)
        for name, column_type in DRAUGHT_COLUMNS.items()
    }
    row["date"] = row["timestamp"] and row["timestamp"].partition("T")[0]
    return {"file_name": record.file_name, "pos": record.pos, **row}


def _pack_shortest(number: int, formats: list[tuple[int, str]]) -> bytes:
    for marker, fmt in formats:
        try:
            return bytes([marker]) + struct.pack(">" + fmt, number)
        except struct.error:
            continue
    raise OverflowError(number)


def _read_exact(stream: io.BytesIO, n_bytes: int) -> bytes:
    data = stream.read(n_bytes)
    if len(data) < n_bytes:
        raise EOFError
    return data


def _read_number(stream: io.BytesIO, fmt: str):
    return struct.unpack(">" + fmt, _read_exact(stream, struct.calcsize(">" + fmt)))[0]


def _unpack(stream: io.BytesIO):
    marker = _read_exact(stream, 1)[0]
    if marker == 0xC1:
        raise ValueError("unused byte")
    if marker < 0x80 or marker >= 0xE0:
        return marker if marker < 0x80 else marker - 256
    if marker in (0xC0, 0xC2, 0xC3):
        return {0xC0: None, 0xC2: False, 0xC3: True}[marker]
    if marker in _NUMBER_FORMATS:
        return _read_number(stream, _NUMBER_FORMATS[marker])
    if marker in _LENGTH_PREFIXED_FORMATS:
        kind, size = _LENGTH_PREFIXED_FORMATS[marker][0], _read_number(
            stream, _LENGTH_PREFIXED_FORMATS[marker][1]
        )
    elif marker >= 0xD4:
        kind, size = "extension", 1 << marker - 0xD4
    else:
        kind, size = (
            ("string", marker % 32)
            if marker >= 0xA0
            else ("array" if marker >= 0x90 else "map", marker % 16)
        )
    if kind == "map":
        return Pairs([(_unpack(stream), _unpack(stream)) for _ in range(size)])
    if kind == "array":
        return [_unpack(stream) for _ in range(size)]
    if kind == "extension":
        return Extension(_read_exact(stream, size + 1))
    return (
        _read_exact(stream, size).decode()
        if kind == "string"
        else _read_exact(stream, size)
    )
