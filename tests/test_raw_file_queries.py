"""Check the named queries over raw files against a reference decoder that reads one value at a time."""

import collections
import hashlib
import itertools

from plimsoll.operators.interpolation import interpolate
from plimsoll.plans import archive, ingest, streams, weather
from plimsoll.schema import WEATHER_PARAMETERS
from plimsoll.sources.tables import read_forecasts
from tests.support import plain_msgpack
from tests.support.folders import draught_rows, feed, get_messages_with_keys
from tests.support.frames import assert_same_rows, frame, read_table_rows
from tests.support.plain_msgpack import KINDS, Pairs, parse_timestamp

MAIN_FIELDS = {
    "mmsi": "string",
    "timestamp": "string",
    "type": "int",
    "lat": "double",
    "lon": "double",
}


def cast_fields(record, fields: dict[str, str]) -> dict:
    return {name: record.get(name, data_type) for name, data_type in fields.items()}


def expected_file_stats(records) -> tuple[dict, dict]:
    content = b"".join(record.raw for record in records)
    return {"n_records": len(records), "n_bytes": len(content)}, {
        "sha256": hashlib.sha256(content).hexdigest()
    }


def test_extract_draught(spark, data_dir):
    assert_same_rows(
        ingest.extract_draught(spark, data_dir), draught_rows(feed(data_dir))
    )


def test_stream_draught(spark, data_dir):
    assert_same_rows(
        streams.stream_draught(spark, data_dir), draught_rows(feed(data_dir))
    )


def test_ingest_draught(spark, data_dir):
    existing_files = [file for file in feed(data_dir) if file["content"] is not None]
    watermark = max(
        read_table_rows(data_dir, "progress_marks"), key=lambda row: row["line_no"]
    )["mtime"]
    latest_mtime = max(file["mtime"] for file in existing_files)
    pending_files = [
        file
        for file in existing_files
        if watermark < file["mtime"].timestamp() and file["mtime"] < latest_mtime
    ]
    assert_same_rows(
        ingest.ingest_draught(spark, data_dir), draught_rows(pending_files)
    )


def test_run_audit(spark, data_dir):
    files = feed(data_dir)
    fields = {"mmsi": "string", "timestamp": "string", "draught": "float"}
    mtimes = {
        file["file_name"]: file["mtime"]
        for file in files
        if file["content"] is not None
    }
    latest_file = max(mtimes, key=mtimes.get)
    expected = [
        {"item": "newest_file", "file_name": latest_file, "mtime": mtimes[latest_file]}
        | dict.fromkeys(["pos", *fields])
    ]
    for item, keys in (
        ("first_identified", ["mmsi"]),
        ("first_draught", ["mmsi", "draught"]),
    ):
        first = get_messages_with_keys(files, *keys)[0]
        metadata = {
            "item": item,
            "file_name": first.file_name,
            "mtime": mtimes[first.file_name],
            "pos": first.pos,
        }
        expected.append(metadata | cast_fields(first, fields))
    assert_same_rows(ingest.run_audit(spark, data_dir), expected)


def test_strict_read_skips_bad_files(spark, data_dir):
    expected = [
        {
            "file_name": record.file_name,
            "pos": record.pos,
            "kind": KINDS[type(record.value)],
        }
        | {
            "n_bytes": len(record.raw),
            "keys": sorted(record.fields) if record.has() else None,
        }
        for file in feed(data_dir)
        if not file["fault"]
        for record in file["records"]
    ]
    assert_same_rows(archive.read_msgpack(spark, data_dir), expected)


def test_tolerant_read_distinguishes_nil_from_absent(spark, data_dir):
    expected = []
    for record in (record for file in feed(data_dir) for record in file["records"]):
        values = cast_fields(record, MAIN_FIELDS | {"draught": "double"})
        nil_keys = [
            name for name in values if record.has(name) and record.fields[name] is None
        ]
        unconverted = [
            name
            for name in values
            if record.has(name) and values[name] is None and name not in nil_keys
        ]
        metadata = {
            "kind": KINDS[type(record.value)],
            "nil_keys": nil_keys,
            "unconverted_keys": unconverted,
        }
        expected.append(
            {"file_name": record.file_name, "pos": record.pos} | values | metadata
        )
    assert_same_rows(archive.read_msgpack_tolerant(spark, data_dir), expected)


def test_nested_values(spark, data_dir):
    def parse_signal(value) -> dict | None:
        if type(value) is not Pairs:
            return None
        fields = {key: field_value for key, field_value in value if type(key) is str}
        slots, ok = fields.get("slots"), fields.get("ok")
        return {
            "dbm": plain_msgpack.cast_value(fields.get("dbm"), "int"),
            "slots": (
                [plain_msgpack.cast_value(slot, "int") for slot in slots]
                if type(slots) is list
                else None
            ),
            "ok": ok if type(ok) is bool else None,
        }

    expected = []
    for record in get_messages_with_keys(feed(data_dir)):
        data = record.fields.get("data")
        uptime = record.fields.get("uptime_ns")
        expected.append(
            {
                "file_name": record.file_name,
                "pos": record.pos,
                "mmsi": record.get("mmsi"),
            }
            | {
                "signal": parse_signal(record.fields.get("signal")),
                "data": data if type(data) is bytes else None,
            }
            | {"uptime_ns": uptime if type(uptime) is int and uptime < 2**63 else None}
        )
    assert_same_rows(archive.read_nested_values(spark, data_dir), expected)


def test_verify_archive(spark, data_dir):
    expected = []
    for file in feed(data_dir):
        good_bytes = sum(len(record.raw) for record in file["records"])
        expected.append(
            {"file_name": file["file_name"], "fault": file["fault"]}
            | {
                "n_records": len(file["records"]),
                "n_maps": len(get_messages_with_keys([file])),
            }
            | {
                "good_bytes": good_bytes,
                "lost_bytes": len(file["content"] or b"") - good_bytes,
            }
        )
    assert_same_rows(archive.verify_archive(spark, data_dir), expected)


def test_chunked_read(spark, data_dir):
    expected = [
        {
            "file_name": file["file_name"],
            "chunk_no": chunk_no,
            "n_records": len(chunk),
            "byte_offset": chunk[0].offset,
        }
        | {
            "n_bytes": expected_file_stats(chunk)[0]["n_bytes"],
            "n_identified": sum(record.has("mmsi") for record in chunk),
        }
        for file in feed(data_dir)
        for chunk_no, chunk in enumerate(itertools.batched(file["records"], 1000))
    ]
    assert_same_rows(archive.read_msgpack_chunked(spark, data_dir), expected)


def test_key_profile(spark, data_dir):
    source_files = collections.defaultdict(list)
    for record in get_messages_with_keys(feed(data_dir)):
        for key, value in record.fields.items():
            source_files[key, KINDS[type(value)]].append(record.file_name)
    expected = [
        {
            "field": key,
            "kind": kind,
            "n_messages": len(names),
            "n_files": len(set(names)),
            "first_file": min(names),
        }
        for (key, kind), names in source_files.items()
    ]
    assert_same_rows(archive.archive_key_profile(spark, data_dir), expected)


def test_archive_to_parquet(spark, data_dir):
    expected = []
    for record in get_messages_with_keys(feed(data_dir)):
        event_time = parse_timestamp(record.get("timestamp"))
        expected.append(
            {
                "file_name": record.file_name,
                "pos": record.pos,
                "day": event_time and event_time.date(),
            }
            | cast_fields(record, MAIN_FIELDS | {"draught": "float"})
            | {"keys": sorted(record.fields), "record": record.raw}
        )
    assert_same_rows(archive.archive_to_parquet(spark, data_dir), expected)


def test_filter_archive(spark, data_dir):
    expected = [
        {"record": record.raw}
        | cast_fields(record, {"mmsi": "string", "draught": "float"})
        for record in get_messages_with_keys(feed(data_dir), "draught")
    ]
    assert_same_rows(archive.filter_archive(spark, data_dir).drop("out_file"), expected)


def test_copy_archive(spark, data_dir):
    expected = []
    for file_no, file in enumerate(feed(data_dir)):
        sizes, digest = expected_file_stats(file["records"])
        expected.append(
            {"file_name": file["file_name"], "out_file": f"testout.{file_no}.msgpack"}
            | sizes
            | digest
        )
    assert_same_rows(archive.copy_archive(spark, data_dir), expected)


def test_compaction(spark, data_dir):
    ordered_records = [
        record
        for file in sorted(feed(data_dir), key=lambda file: file["mtime"])
        for record in file["records"]
    ]
    expected = []
    for file_no, chunk in enumerate(itertools.batched(ordered_records, 2000)):
        sizes, digest = expected_file_stats(chunk)
        start_location = {"first_file": chunk[0].file_name, "first_pos": chunk[0].pos}
        expected.append({"file_no": file_no} | sizes | start_location | digest)
    assert_same_rows(archive.write_rolling(spark, data_dir), expected)


def test_sort_by_vessel(spark, data_dir):
    rows = [
        {"file_name": record.file_name, "pos": record.pos}
        | {
            "mmsi": record.get("mmsi"),
            "event_time": parse_timestamp(record.get("timestamp")),
        }
        for record in get_messages_with_keys(feed(data_dir))
    ]
    rows.sort(
        key=lambda row: [
            (row[key] is not None, row[key]) for key in ("mmsi", "event_time")
        ]
    )
    expected = [
        {"position": position, "file_no": position // 2000} | row
        for position, row in enumerate(rows)
    ]
    assert_same_rows(archive.sort_archive_by_vessel(spark, data_dir), expected)


def test_group_by_vessel(spark, data_dir):
    groups = collections.defaultdict(list)
    for record in get_messages_with_keys(feed(data_dir)):
        groups[record.get("mmsi")].append(record)
    expected = [
        {
            "mmsi": mmsi,
            "n_messages": len(group),
            "n_bytes": expected_file_stats(group)[0]["n_bytes"],
        }
        | {"n_files": len({record.file_name for record in group})}
        | {"first_file": group[0].file_name, "first_pos": group[0].pos}
        for mmsi, group in groups.items()
    ]
    assert_same_rows(archive.group_archive_by_vessel(spark, data_dir), expected)


def test_weather_enrichment_matches_for_raw_and_decoded_messages(spark, data_dir):
    fields = {"mmsi": "string", "timestamp": "string", "lat": "double", "lon": "double"}
    position_rows = [
        cast_fields(record, fields)
        | {"n_keys": len({*record.fields, *WEATHER_PARAMETERS.values()})}
        for record in get_messages_with_keys(feed(data_dir), "lat", "lon", "timestamp")
    ]
    decoded_df = frame(
        spark,
        "mmsi string, timestamp string, lat double, lon double, n_keys int",
        position_rows,
    )
    expected_df = interpolate(decoded_df, read_forecasts(spark, data_dir))
    assert_same_rows(
        weather.enrich_archive_weather(spark, data_dir).drop("out_file"), expected_df
    )
