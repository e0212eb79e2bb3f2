"""Tests for the MessagePack helpers used by scan and sink tasks. The corrupt inputs are synthetic."""

import json
import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plimsoll.sources.msgpack.decode import ABSENT, MapEntries, decode_as_text, convert
from plimsoll.sources.msgpack.encode import (
    message_encoding,
    encode_values,
    upsert_map_entries,
)
from plimsoll.sources.msgpack.wire import Block
from tests.support.plain_msgpack import (
    KINDS,
    PreEncoded,
    Extension,
    Pairs,
    pack,
    unpack_file,
)

KEYS = st.sampled_from(["mmsi", "draught", "Draught", "é", "", "k" * 40])
SCALARS = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-(2**63), 2**64 - 1),
    st.floats(allow_nan=False),
    st.text(max_size=40),
    st.integers(0, 300).map(lambda length: "x" * length),
    st.binary(max_size=5),
    st.binary(min_size=1, max_size=5).map(Extension),
)
VALUES = st.recursive(
    SCALARS,
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(KEYS, inner),
    max_leaves=6,
)
MAPS = st.one_of(
    st.lists(st.tuples(KEYS, SCALARS), max_size=20),
    st.lists(st.tuples(KEYS | VALUES, VALUES), max_size=4),
).map(Pairs)
examples = settings(max_examples=200, deadline=None, database=None)


def frame_records(content: bytes) -> tuple[Block, np.ndarray]:
    block = Block(content)
    return block, np.array(block.frame(0, block.size)[0][:-1], np.int64)


@pytest.mark.parametrize(
    ("hexadecimal", "bounds", "fault"),
    [
        ("", [0], None),
        ("80", [0, 1], None),
        ("81 a4 6d6d7369 01", [0, 7], None),
        ("a1 61 a1 62", [0, 2, 4], None),
        ("81 a1 78 93 ff c3 c4 01 00", [0, 9], None),
        ("de 0001 a1 78 c0 df 00000001 a1 78 c0", [0, 6, 14], None),
        ("d6 ff 00000000", [0, 6], None),
        ("80 c1 80", [0, 1], "invalid"),
        ("81 a1 78 a2 c328", [0], "invalid"),
        ("a3 eda080", [0], "invalid"),
        ("80 81 a4 6d", [0, 1], "truncated"),
        ("82 a1 78 01", [0], "truncated"),
        ("a3 ff", [0], "truncated"),
        ("de 00", [0], "truncated"),
        ("dd ffffffff 01", [0], "truncated"),
    ],
)
def test_framing_returns_expected_boundaries_and_fault(hexadecimal, bounds, fault):
    block = Block(bytes.fromhex(hexadecimal))
    assert block.frame(0, block.size) == (bounds, fault)


def test_framing_does_not_cross_file_boundary():
    message = pack({"mmsi": 1, "draught": 2})
    assert Block(message).frame(0, len(message) - 1) == ([0], "truncated")


@examples
@given(st.lists(MAPS | VALUES, max_size=5), st.data())
def test_framing_of_corrupt_files_matches_reference_decoder(values, data):
    content = bytearray(b"".join(map(pack, values)))
    offset = data.draw(st.integers(0, len(content)))
    content[offset : offset + data.draw(st.sampled_from([0, 1, 10_000]))] = data.draw(
        st.binary(max_size=2)
    )
    expected, fault = unpack_file(bytes(content))
    bounds = [0, *(record.offset + len(record.raw) for record in expected)]
    assert Block(bytes(content)).frame(0, len(content)) == (bounds, fault)


@examples
@given(st.lists(MAPS | VALUES, max_size=6))
def test_map_entries_keep_last_value_per_string_key(values):
    content = b"".join(map(pack, values))
    expected = [record.fields or {} for record in unpack_file(content)[0]]
    entries = MapEntries(*frame_records(content))
    keys, kinds = entries.keys_and_kinds()
    assert keys.to_pylist() == list(map(sorted, expected))
    assert kinds.to_pylist() == [
        [KINDS[type(fields[key])] for key in sorted(fields)] for fields in expected
    ]
    assert list(entries.find(["draught"])["draught"] != ABSENT) == [
        "draught" in fields for fields in expected
    ]


@pytest.mark.parametrize(
    ("value", "as_string", "as_int", "as_double"),
    [
        (257, "257", 257, 257.0),
        (-40, "-40", -40, -40.0),
        (2**31, "2147483648", None, 2.0**31),
        (2**64 - 1, "18446744073709551615", None, 2.0**64),
        (7.0, "7.0", 7, 7.0),
        (-0.0, "-0.0", 0, -0.0),
        (21.3, "21.3", None, 21.3),
        (PreEncoded(bytes.fromhex("ca 40f00000")), "7.5", None, 7.5),
        ("-7.5", "-7.5", None, -7.5),
        ("007.00", "007.00", 7, 7.0),
        ("1e3", "1e3", None, None),
        (" 7", " 7", None, None),
        ("7\n", "7\n", None, None),
        ("", "", None, None),
        (True, "true", None, None),
        (None, None, None, None),
        (b"7", None, None, None),
        ([7], None, None, None),
    ],
)
def test_values_convert_to_column_types(value, as_string, as_int, as_double):
    actual = [
        convert(*frame_records(pack(value)), data_type)[0].as_py()
        for data_type in ("string", "int", "double")
    ]
    assert actual == [as_string, as_int, as_double]


@pytest.mark.parametrize(
    "values",
    [
        [
            sign * 2**bits + shift
            for bits in (0, 5, 7, 8, 15, 16, 31, 32, 62)
            for sign in (1, -1)
            for shift in (-1, 0)
        ],
        ["é", None, *("x" * length for length in (0, 31, 32, 255, 256, 65535, 65536))],
        [b"", b"x" * 256, None],
        [0.0, -1.5, math.inf, None],
        [True, False, None],
        [[], [1, None], list(range(16)), None],
        [{"a": 1, "b": ["x"]}, {"a": None, "b": None}, None],
    ],
    ids=["integers", "text", "binary", "floats", "booleans", "arrays", "structs"],
)
def test_values_use_shortest_encoding(values):
    assert encode_values(pa.array(values)).to_pylist() == list(map(pack, values))


def test_message_encoding_includes_only_present_fields():
    batch = pa.record_batch(
        {
            "mmsi": ["7", None, None],
            "draught": [None, 2.5, None],
            "nil_keys": [["draught", "mmsi", "other"], [], []],
        }
    )
    encoded = message_encoding(["mmsi", "draught"]).encode(batch)
    assert encoded["record"].to_pylist() == [
        pack({"mmsi": "7", "draught": None}),
        pack({"draught": 2.5}),
        pack({}),
    ]
    assert (list(encoded["n_pairs"]), list(encoded["n_nil"])) == ([2, 1, 0], [1, 0, 0])


@examples
@given(st.lists(MAPS, min_size=1, max_size=4))
def test_upsert_preserves_other_map_entries(maps):
    updated = upsert_map_entries(
        pa.array(map(pack, maps)), pa.array([{"draught": 1.5}] * len(maps))
    )
    expected = [
        Pairs([*(pair for pair in pairs if pair[0] != "draught"), ("draught", 1.5)])
        for pairs in maps
    ]
    assert updated.to_pylist() == list(map(pack, expected))


def test_decode_as_text_returns_json():
    message = {
        "mmsi": 7,
        "name": 'É "x"',
        "draught": None,
        "nested": [1.5, True, {"a": -1}],
    }
    assert json.loads(
        decode_as_text(pack(message | {"raw": b"\x01\xff"}))
    ) == message | {"raw": "0x01ff"}
