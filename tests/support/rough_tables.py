"""Sample tables extended with edge cases. All added rows, including corrupt ones, are synthetic test data."""

import datetime
import itertools
import random
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from plimsoll.schema import WEATHER_PARAMETERS
from plimsoll.sources.tables import SCHEMAS
from tests.support.frames import at, stamp
from tests.support.plain_msgpack import PreEncoded, Extension, Pairs, pack

TIMESTAMPS = [
    *(
        "2024-03-01T00:00:00Z",
        "2024-03-01 00:00:00",
        "2024-02-29T22:00:00-02:00",
        "2024-03-01T18:00:00+18:00",
    ),
    *(
        "2024-03-01T05:59:59.999999Z",
        "2024-03-01T03:00:00.5",
        "1970-01-01T00:00:00+01:00",
        "2099-12-31T23:59:59-18:00",
    ),
    *(
        "2024-02-30T00:00:00Z",
        "2024-03-01T24:00:00Z",
        "2024-03-01T00:00:60Z",
        "2024-03-01T00:00:00+18:01",
    ),
    *(
        "2024-03-01T00:00:00.1234567Z",
        "1969-12-31T23:59:59Z",
        "2024-03-01t00:00:00z",
        "2024-03-01T00:00:00Z\n",
    ),
    *(" 2024-03-01T00:00:00Z", "2024-03-01", "２０２４-03-01T00:00:00Z", "T", "", None),
]
IDS = ["111111111", "000000007", "7", "", " ", "200000005\n", "２00000005"]
IDS += ["Ünknown", "\U0001f6a2", "\uffff", "it's \\ ${x}", None]
MEASUREMENTS = [
    None,
    nan,
    inf,
    -inf,
    -0.0,
    0.0,
    -3.0,
    0.1,
    0.6,
    2.5,
    7.0,
    7.5,
    21.3,
    70.0,
]
COORDINATES = [
    (50.25, -12.75),
    (50.3, -12.6),
    (0.0, -0.0),
    (-0.1, -0.1),
    (0.1, 0.25),
    (90.0, 180.0),
]
COORDINATES += [(91.0, 181.0), (nan, 1.0), (50.0, None)]
NIL_KEYS = [
    "mmsi",
    "draught",
    "Draught",
    "lat",
    "lon",
    "timestamp",
    "destination",
    "other",
]
RAW_KEYS = [
    "mmsi",
    "mmsi",
    "draught",
    "draught",
    "type",
    "beam",
    "date",
    "Temperature",
    "é",
    "",
    5,
    None,
    [1],
]
NMEA_SENTENCES = [
    *(
        "!*00",
        "!a*61\r\n\r\n!j*6a\n!j*6B",
        "!é*e9",
        "",
        "\n",
        "!a*61 ",
        ",,,,,,",
        ",,,,,wwwwwww",
    ),
    *(
        "!AIVDM,1,1,,A,13u?et,0*00",
        "!AIVDM,1,1,,B,1Xu?etP,0*00",
        "!AIVDM,1,1,,B,0000001é,0*00",
        None,
    ),
]


def write_edge_case_tables(source_dir: str, output_dir: Path) -> None:
    """Add edge-case rows to the sample tables and write each in random order as three Parquet part files."""
    chance = random.Random(7)
    generators = {
        "ais_messages": _generate_messages,
        "feed_files": _generate_files,
        "folder_listings": _generate_listings,
        "weather_nodes": _generate_forecasts,
        "draught_history": _generate_history,
        "sort_keys": _generate_sort_keys,
    }
    for name in SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        rows += generators[name](chance, rows) if name in generators else []
        chance.shuffle(rows)
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            part_table = pa.Table.from_pylist(rows[part::3], table.schema)
            pq.write_table(
                part_table, output_dir / f"{name}.parquet" / f"{part}.parquet"
            )


def _generate_messages(chance: random.Random, given: list[dict]) -> list[dict]:
    choice = chance.choice
    edge_cases = [
        dict(zip(("lat", "lon"), choice(COORDINATES)))
        | {
            name: choice(MEASUREMENTS)
            for name in ("draught", "length", "beam", "speed", "course")
        }
        | {
            "mmsi": choice(IDS),
            "timestamp": choice(TIMESTAMPS),
            "nmea": choice(NMEA_SENTENCES),
            "device": choice(["rx", "", None]),
        }
        | {
            "destination": choice(["", None]),
            "ship_type": choice([None, -200, 0, 70, 8010, 70000]),
        }
        | {
            "loaded": choice([None, 0, 1, 2, 3]),
            "nil_keys": chance.choices(NIL_KEYS, k=2),
        }
        for _ in range(300)
    ]
    hot_key_rows = [
        {
            "mmsi": "111111111",
            "timestamp": stamp(minute),
            "lat": 50.2 + minute / 20000,
            "lon": -12.7,
        }
        | {
            "speed": 0.1 if minute % 400 < 300 else 9.0,
            "course": 0.0,
            "draught": choice([None, 4.0 + minute // 500]),
        }
        for minute in range(0, 2000, 2)
        if not 900 < minute < 932
    ]
    duplicate_message = {
        "mmsi": "111111111",
        "timestamp": stamp(100),
        "lat": 50.21,
        "lon": -12.7,
        "draught": 4.0,
    }
    duplicates = [duplicate_message | {"received_at": at(101)}] * 400
    antimeridian_and_polar_rows = [
        {
            "mmsi": mmsi,
            "timestamp": stamp(minute),
            "lat": lat,
            "lon": lon,
            "draught": draught,
        }
        for mmsi, minute, lat, lon, draught in [
            ("300000001", -0.5, 10.0, 179.999, None),
            ("300000001", 29.5, 10.0, -179.9, None),
            ("300000002", 0.5, 10.0, -179.999, None),
            ("300000002", 10.5, None, None, 3.0),
            ("300000002", 20.5, 10.0, -179.95, None),
            ("300000003", 0, 89.995, 0.0, None),
            ("300000004", 0, 89.995, 180.0, None),
        ]
    ]
    chained_id_rows = [
        {"mmsi": f"4000000{(i + 1) // 2:02d}", "eu_id": f"900000{i // 2:02d}"}
        for i in range(90)
    ]
    first_id = max(row["msg_id"] for row in given) + 1
    return [
        {
            "msg_id": first_id + 1000 * i,
            "shard_id": choice([-1, 2**40, 2**40]),
            "nil_keys": [],
        }
        | {"received_at": at(chance.randrange(0, 3000, 30))}
        | row
        for i, row in enumerate(
            edge_cases
            + hot_key_rows
            + duplicates
            + antimeridian_and_polar_rows
            + chained_id_rows
        )
    ]


def _generate_files(chance: random.Random, given: list[dict]) -> list[dict]:
    values = [
        None,
        True,
        0,
        257,
        -40,
        2**40,
        2**64 - 1,
        7.0,
        21.3,
        nan,
        "7",
        "-7.5",
        "5.0",
        "1e3",
        " 7",
        "",
        "é",
    ]
    values += [b"7", [7], {"mmsi": 1}, Extension(b"\x01ab")]
    values += [
        PreEncoded(b"\xca\x40\xf0\x00\x00"),
        PreEncoded(b"\xd3" + bytes(7) + b"\x05"),
    ]

    def generate_random_map() -> Pairs:
        keys = chance.choices(RAW_KEYS, k=7)
        position_fields = [
            *zip(("lat", "lon"), chance.choice(COORDINATES)),
            ("timestamp", chance.choice(TIMESTAMPS)),
        ]
        return Pairs(
            [(key, chance.choice(values)) for key in keys]
            + position_fields[: chance.choice([0, 2, 3, 3])]
        )

    def pack_random_maps(count: int) -> bytes:
        return b"".join(pack(generate_random_map()) for _ in range(count))

    contents = {
        "a:b+c [1] %20.json": pack_random_maps(40),
        "archive.gz": b"".join(map(pack, [*values, {}])) + pack_random_maps(3),
        "large": pack_random_maps(2100),
        "large with a long record": (
            pack_random_maps(20)
            + pack({"mmsi": 1, "draught": 1, "nested": pack_random_maps(150)})
            + pack_random_maps(50)
        ),
        "large and invalid": pack_random_maps(120)
        + b"\x81\xa1a\xa2\xff\xfe"
        + pack_random_maps(120),
        "large and truncated": pack_random_maps(120)
        + b"\xdb\xff\xff\xff\xff"
        + pack_random_maps(60),
        "invalid before truncated": b"\x93\xa1\xff",
        "\U0001f6a2": pack_random_maps(2) + b"\xc1",
        "\uffff": pack_random_maps(2),
        "empty": b"",
        "missing": None,
    }
    max_mtime = max(row["mtime"] for row in given)
    return [
        {"file_name": name, "content": content, "arrived_at": at(700 * i - 3000)}
        | {
            "mtime": {
                "missing": at(10**5),
                "empty": max_mtime,
                "archive.gz": at(-(10**6)),
            }.get(name, at(i // 2))
        }
        for i, (name, content) in enumerate(contents.items())
    ]


def _generate_listings(chance: random.Random, given: list[dict]) -> list[dict]:
    return [
        {"polled_at": at(10_000 + poll), "file_name": name}
        | {"mtime": at(chance.randrange(5)), "size_bytes": chance.randrange(3)}
        for poll in range(20)
        for name in chance.sample(IDS[:-1], 3)
    ]


def _generate_forecasts(chance: random.Random, given: list[dict]) -> list[dict]:
    names = [*WEATHER_PARAMETERS.values(), "wave height"]
    origin_grid = itertools.product(
        names,
        [0, 1, 360],
        [-0.25, 0.0, 0.1, 0.25],
        [-0.25, 0.0, 0.25],
        [-300, -200, -100],
    )
    edge_cases = [
        {
            "parameter_name": name,
            "valid_time": at(minute),
            "lat": lat,
            "lon": lon,
            "issued_at": at(issued_minute),
        }
        | {"value": chance.choice([None, nan, inf, *[10.0, 10.8, 190.0, 350.0] * 8])}
        for name, minute, lat, lon, issued_minute in origin_grid
        if chance.random() < 0.8
    ]
    coastal_rows = [
        {
            "parameter_name": "Wave Height",
            "valid_time": at(0),
            "lat": -20 + y / 4,
            "lon": x / 4,
            "issued_at": at(-100),
        }
        | {"value": chance.random() if x == -20 else None}
        for y, x in itertools.product(range(3), range(-20, 30))
        if x != 25
    ]
    return edge_cases + edge_cases[:50] + coastal_rows


def _generate_history(chance: random.Random, given: list[dict]) -> list[dict]:
    edge_cases = [
        {
            "run_date": datetime.date(2024, 3, chance.choice([1, 2, 20])),
            "mmsi": chance.choice(IDS),
        }
        | {
            "timestamp": chance.choice(TIMESTAMPS),
            "draught": chance.choice(MEASUREMENTS),
        }
        | {"date": chance.choice(["", None])}
        for _ in range(200)
    ]
    return edge_cases + edge_cases[:40] + given[:1] * 200


def _generate_sort_keys(chance: random.Random, given: list[dict]) -> list[dict]:
    values = [*IDS, "e\u0301", "\u00e9", "\0", "x" * 300, *["same"] * 12]
    return [
        {
            "row_id": 10**6 + 3 * i,
            "shard_id": chance.choice([-1, 7, 7]),
            "value": chance.choice(values),
        }
        for i in range(4000)
    ]
