"""Tests for listing, reading and writing files on disk, using synthetic messages and corruption."""

import hashlib
import json

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from plimsoll.jobs import (
    archive,
    audit,
    enrichment,
    inspection,
    loading,
    sorting,
    typed,
)
from plimsoll.settings import SPLIT_BYTES, overriding
from plimsoll.sources import files
from plimsoll.sources.catalog import list_files
from plimsoll.sources.msgpack.encode import Encoding, value_encoding, encode_values
from plimsoll.sources.msgpack.scan import (
    ScanSpec,
    read_records,
    read_splits,
    read_fault_report,
)
from plimsoll.sources.msgpack.sink import next_file_number, write_files
from plimsoll.sources.msgpack.splits import plan_splits
from plimsoll.sources.store import StoredTable
from tests.support.folders import read_folder_contents, write_message_file, report
from tests.support.frames import collect_column, frame, make_messages_df, records
from tests.support.plain_msgpack import pack, unpack_file


def read_file_values(path) -> list:
    decoded, fault = unpack_file(path.read_bytes())
    assert fault is None
    return [
        record.value if record.fields is None else record.fields for record in decoded
    ]


def read_numbered_files(folder, pattern: str) -> list[list]:
    return [
        read_file_values(folder / (pattern % file_no))
        for file_no in range(next_file_number(f"{folder}/{pattern}"))
    ]


def test_list_files_is_not_recursive(spark, tmp_path):
    for name in ("a:b+c.json", "_underscore", ".dot"):
        write_message_file(tmp_path, name, [], mtime=1.5)
    write_message_file(tmp_path / "below", "hidden", [1])
    listed = records(list_files(spark, tmp_path).files)
    assert {row["file_name"] for row in listed} == {"a:b+c.json", "_underscore", ".dot"}
    assert {(row["mtime"].timestamp(), row["size_bytes"]) for row in listed} == {
        (1.5, 0)
    }


def test_list_files_deduplicates_paths_and_includes_missing_files(spark, tmp_path):
    path = write_message_file(tmp_path, "here", [1])
    catalog = list_files(spark, [path, path, str(tmp_path / "gone")])
    assert collect_column(catalog.files, "size_bytes", "file_name") == [None, 1]


def test_on_fault_mode_keeps_rejects_or_fails_on_bad_files(spark, tmp_path):
    paths = [
        write_message_file(tmp_path, "cut", [1], tail=b"\xa4m"),
        write_message_file(tmp_path, "sound", [2]),
        f"{tmp_path}/gone",
    ]
    catalog = list_files(spark, paths)
    report_path = f"{tmp_path}/notes"
    assert collect_column(
        read_records(catalog, ScanSpec(value_type="int")), "value", "value"
    ) == [1, 2]
    strict_spec = ScanSpec(value_type="int", on_fault="reject", report=report_path)
    assert collect_column(read_records(catalog, strict_spec), "value", "value") == [2]
    assert collect_column(
        read_fault_report(spark, report_path), "fault", "file_name"
    ) == ["truncated", "missing"]
    with pytest.raises(PythonException, match="cut is truncated at byte 1"):
        read_records(list_files(spark, paths[:2]), ScanSpec(on_fault="fail")).collect()


@pytest.mark.parametrize(
    "options",
    [{"on_fault": "ignore"}, {"fields": {"a": "date"}}, {"fields": {"pos": "int"}}],
)
def test_scan_spec_rejects_invalid_options(options):
    with pytest.raises(ValueError):
        ScanSpec(**options)


def test_required_key_matches_only_top_level_keys(spark, tmp_path):
    path = write_message_file(
        tmp_path,
        "f",
        [{"text": "draught"}, {"a": {"draught": 1}}, "draught", {"draught": None}],
    )
    assert collect_column(
        read_records(list_files(spark, path), ScanSpec(require=["draught"])),
        "pos",
        "pos",
    ) == [3]


def test_large_file_splits_on_record_boundaries_despite_embedded_records(
    spark, tmp_path, tiny_limits
):
    blob_message = {"mmsi": 0, "blob": b"".join(pack(report(9)) for _ in range(3000))}
    values = [*map(report, range(1, 200)), blob_message, *map(report, range(200, 400))]
    catalog = list_files(spark, write_message_file(tmp_path, "large", values))
    assert plan_splits(catalog).filter("n_bytes > 0").count() > 5
    records_df = read_records(catalog, ScanSpec({"mmsi": "int"}))
    assert collect_column(records_df, "mmsi", "pos") == [
        value["mmsi"] for value in values
    ]


def test_chunk_can_be_read_independently(spark, tmp_path):
    chunks_df = inspection.index_chunks(
        spark,
        write_message_file(tmp_path, "f", list(map(report, range(8)))),
        records_per_chunk=3,
    )
    second_chunk = records(
        read_splits(chunks_df.filter("chunk_no = 1"), ScanSpec({"mmsi": "int"}))
    )
    assert [(row["pos"], row["mmsi"]) for row in second_chunk] == [
        (3, 3),
        (4, 4),
        (5, 5),
    ]


def test_sink_concatenates_parts_fills_numbering_gaps_and_overwrites_files(
    spark, tmp_path
):
    write_message_file(tmp_path, "100%-1", ["stale"])
    write_message_file(tmp_path, "unrelated", ["stays"])
    df = frame(
        spark,
        "file_no int, part int, value int",
        [(2, 1, 4), (2, 0, 3), (0, 0, 2), (0, 0, 1), (2, 7, 5)],
    )
    written = write_files(
        df.repartition(3, "part"),
        f"{tmp_path}/100%-%s",
        ["value"],
        value_encoding("value"),
    )
    assert {
        name: read_file_values(tmp_path / name)
        for name in read_folder_contents(tmp_path)
    } == {
        "100%-0": [1, 2],
        "100%-1": [],
        "100%-2": [3, 4, 5],
        "unrelated": ["stays"],
    }
    assert (written.n_files, collect_column(written.files, "n_records", "file_no")) == (
        3,
        [2, 0, 3],
    )
    for row in records(written.files):
        assert row["sha256"] == hashlib.sha256(files.read(row["path"])).hexdigest()


def test_failed_write_preserves_existing_files(spark, tmp_path):
    def fail_on_late_batch(batch):
        if batch["id"][-1].as_py() > 20_000:
            raise RuntimeError("stopped")
        return {"record": encode_values(batch["id"])}

    write_message_file(tmp_path, "0", ["earlier"])
    df = spark.range(30_000, numPartitions=1).selectExpr(
        "id", "0 AS file_no", "0 AS part"
    )
    with pytest.raises(Exception, match="stopped"):
        write_files(df, f"{tmp_path}/%s", ["id"], Encoding(["id"], fail_on_late_batch))
    assert read_folder_contents(tmp_path) == {"0": pack("earlier")}


def test_sink_recovers_from_task_failures_during_write_and_commit(
    spark, tmp_path, monkeypatch
):
    original_move = files.move

    def fail_on_first_attempt():
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    def encode_or_fail(batch):
        if batch["id"][0].as_py() % 15_000:
            fail_on_first_attempt()
        return {"record": encode_values(batch["id"])}

    def move_then_fail(source, target):
        original_move(source, target)
        fail_on_first_attempt()

    monkeypatch.setattr(files, "move", move_then_fail)
    df = spark.range(30_000, numPartitions=2).selectExpr(
        "id", "id DIV 12000 AS file_no", "id DIV 15000 AS part"
    )
    written = write_files(
        df, f"{tmp_path}/%s", ["id"], Encoding(["id"], encode_or_fail)
    )
    assert collect_column(written.files, "n_records", "file_no") == [
        12_000,
        12_000,
        6_000,
    ]
    assert [
        value
        for name in sorted(read_folder_contents(tmp_path))
        for value in read_file_values(tmp_path / name)
    ] == list(range(30_000))


def test_export_round_trip_distinguishes_nil_from_absent(spark, tmp_path, tiny_limits):
    small_shard = [
        {"shard_id": 9, "mmsi": "7", "nil_keys": ["draught"]},
        {"shard_id": 9},
    ]
    large_shard = [
        {"shard_id": -1, "type": number, "lat": 0.5, "scaled": True}
        for number in range(200)
    ]
    archive.export_messages(
        make_messages_df(spark, small_shard + large_shard).repartition(5),
        str(tmp_path),
        "shard-%s",
    )
    assert read_file_values(tmp_path / "shard-0") == [
        {"type": number, "lat": 0.5, "scaled": True} for number in range(200)
    ]
    assert read_file_values(tmp_path / "shard-1") == [
        {"mmsi": "7", "draught": None},
        {},
    ]


def test_filter_preserves_record_order_and_is_idempotent(spark, tmp_path, tiny_limits):
    values = [
        report(number) if number % 3 else {"mmsi": number} for number in range(600)
    ]
    sources = [
        write_message_file(tmp_path, "large", values, tail=b"\xc1"),
        f"{tmp_path}/gone",
    ]
    first_run = archive.filter_archive(spark, sources, f"{tmp_path}/once")
    archive.filter_archive(spark, f"{tmp_path}/once", f"{tmp_path}/twice")
    assert (
        first_run.inputs.n_files,
        collect_column(first_run.faults(), "fault", "file_name"),
    ) == (2, ["missing", "invalid"])
    first_output, second_output = (
        read_numbered_files(tmp_path / folder, archive.FILTERED_FILE_PATTERN)
        for folder in ("once", "twice")
    )
    assert len(first_output) > 3 and all(first_output)
    assert sum(first_output, []) == [value for value in values if "draught" in value]
    assert sum(map(len, second_output)) == sum(map(len, first_output))
    assert all(
        [value for value in sum(second_output, []) if value in file_values]
        == file_values
        for file_values in first_output
    )


def test_compaction_fills_each_file_to_record_limit(spark, tmp_path):
    write_message_file(tmp_path / "in", "a", [4, 5], mtime=2)
    write_message_file(tmp_path / "in", "b", [1, 2, 3], mtime=1)
    original_contents = read_folder_contents(tmp_path / "in")
    archive.compact_archive(
        spark, tmp_path / "in", f"{tmp_path}/out/%s", records_per_file=2
    )
    assert [
        read_file_values(tmp_path / "out" / name)
        for name in sorted(read_folder_contents(tmp_path / "out"))
    ] == [[1, 2], [3, 4], [5]]
    assert read_folder_contents(tmp_path / "in") == original_contents


@pytest.mark.parametrize("n_partitions", [1, 17])
def test_sorted_run_is_globally_ordered_by_sort_key(
    spark, tmp_path, tiny_limits, n_partitions
):
    df = frame(
        spark, "row_id bigint, value bigint", [(n, n * 37 % 101) for n in range(150)]
    )
    run = sorting.write_sorted_run(
        df.repartition(n_partitions), str(tmp_path), -col("value"), records_per_file=40
    )
    written = [
        read_file_values(tmp_path / f"sorted-{file_no}.msgpack")
        for file_no in range(run.n_files)
    ]
    assert list(map(len, written)) == [40, 40, 40, 30]
    assert sum(written, []) == sorted((n * 37 % 101 for n in range(150)), reverse=True)


def test_sorts_100k_random_strings(spark, tmp_path):
    df = spark.range(100_000, numPartitions=4).selectExpr(
        "id AS row_id", "md5(string(id)) AS value"
    )
    run = sorting.write_sorted_run(df, str(tmp_path))
    expected = sorted(
        hashlib.md5(str(number).encode()).hexdigest() for number in range(100_000)
    )
    assert (
        run.n_files,
        collect_column(sorting.read_sorted_run(run, "string"), "value", "position"),
    ) == (50, expected)


@pytest.mark.parametrize(
    ("values", "defect"),
    [([1, 3, 2, 4], "out of order"), ([1, 2, 2, 4], "lost or repeated")],
)
def test_verify_sorted_run_rejects_invalid_run(spark, values, defect):
    run_df = frame(
        spark,
        "position bigint, file_no bigint, value int",
        [(n, n // 2, v) for n, v in enumerate(values)],
    )
    with pytest.raises(ValueError, match=defect):
        sorting.verify_sorted_run(
            run_df,
            frame(spark, "value int", [(1,), (2,), (3,), (4,)]),
            records_per_file=2,
        )


def test_sorted_archive_manifest_records_key_ranges(spark, tmp_path):
    source = write_message_file(
        tmp_path, "f", [report(3), {}, report(1), "no message", report(2)]
    )
    sorting.sort_archive_by_vessel(spark, source, f"{tmp_path}/out", records_per_file=3)
    assert read_file_values(tmp_path / "out/sorted-0.msgpack") == [
        {},
        report(1),
        report(2),
    ]
    manifest_df = StoredTable(spark, f"{tmp_path}/out/_manifest").read()
    bounds_df = manifest_df.selectExpr(
        "file_no", "array(first_key.mmsi, last_key.mmsi) AS ids"
    )
    assert collect_column(bounds_df, "ids", "file_no") == [[None, "2"], ["3", "3"]]


def test_fetch_vessel_returns_all_matching_raw_records(spark, tmp_path):
    values = [
        {"mmsi": 257, "extra": [b"x"]},
        {"mmsi": "257"},
        {"mmsi": " 257"},
        {"mmsi": None},
        {},
    ]
    loading.bucket_by_vessel(
        spark, write_message_file(tmp_path, "f", values), f"{tmp_path}/groups"
    )
    for mmsi, expected in (("257", values[:2]), (None, values[3:]), ("unknown", [])):
        vessel_df = loading.fetch_vessel(spark, f"{tmp_path}/groups", mmsi)
        assert collect_column(vessel_df, "record", "pos") == list(map(pack, expected))


def test_reload_overwrites_table_and_quarantine(spark, tmp_path):
    for values in ([report(1), 1, 2], [report(2), "text"]):
        result = loading.convert_archive_to_parquet(
            spark,
            write_message_file(tmp_path, "f", values),
            {"mmsi": "int"},
            f"{tmp_path}/t",
        )
    assert collect_column(result.rows, "mmsi", "pos") == [2]
    assert collect_column(
        StoredTable(spark, f"{tmp_path}/t/quarantine").read(), "kind", "pos"
    ) == ["string"]


def test_write_atomic_overwrites_existing_file(tmp_path):
    for number in (1, 2):
        files.write_atomic(
            f"file:{tmp_path}/new folder/a:b.json", json.dumps(number).encode()
        )
    assert read_folder_contents(tmp_path) == {"new folder/a:b.json": b"2"}


@pytest.mark.parametrize("path", ["s3a://bucket/a:b", "hdfs:///feed", "viewfs:/feed"])
def test_remote_path_is_not_treated_as_local(path):
    assert not files.is_local(path)
    assert files.qualify_path(path) == path


@pytest.mark.parametrize("path", ["/feed/a:b", "file:/feed/a:b", "file:///feed/a:b"])
def test_local_path_resolves_consistently_for_spark_and_tasks(path):
    assert files.qualify_path(path).startswith("file:/")
    assert files.resolve_filesystem(files.qualify_path(path))[1] == "/feed/a:b"


def test_missing_source_path_raises_and_preserves_output(spark, tmp_path):
    write_message_file(tmp_path / "out", "ais-0.msgpack", [report(1)])
    with pytest.raises(FileNotFoundError):
        enrichment.enrich_archive(
            spark, f"{tmp_path}/unmounted", spark.range(0), f"{tmp_path}/out"
        )
    assert read_folder_contents(tmp_path) == {"out/ais-0.msgpack": pack(report(1))}


def test_rerun_with_smaller_input_leaves_no_stale_records(spark, tmp_path):
    for values in ([1, 2, 3, 4, 5, 6], [9, 8]):
        df = frame(spark, "row_id bigint, value bigint", list(enumerate(values)))
        sorting.write_sorted_run(df, f"{tmp_path}/run", records_per_file=2)
        archive.compact_archive(
            spark,
            write_message_file(tmp_path, "f", values),
            f"{tmp_path}/compact/%s",
            records_per_file=2,
        )
    assert read_numbered_files(tmp_path / "run", sorting.SORTED_FILE_PATTERN) == [
        [8, 9],
        [],
        [],
    ]
    assert read_numbered_files(tmp_path / "compact", "%s") == [[9, 8], [], []]


def test_scan_tolerates_bad_files_and_bounds_read_size(spark, tmp_path, monkeypatch):
    original_read = files.read
    padding = pack(report(2)) * 80_000

    def guarded_read(path, offset=0, length=None):
        if "locked" in path:
            raise PermissionError(path)
        if length > 1_200_000:
            raise MemoryError(length)
        return original_read(path, offset, length)

    write_message_file(
        tmp_path, "false array", [1], tail=b"\xdd\xff\xff\xff\xff" + padding + b"\xc1"
    )
    write_message_file(
        tmp_path, "false text", [1], tail=b"\xdb\xff\xff\xff\xff" + padding
    )
    write_message_file(
        tmp_path,
        "garbled text",
        [1],
        tail=b"\xdb\x00\x20\x00\x00" + b"a" * 2_000_000 + padding,
    )
    write_message_file(tmp_path, "locked", [1])
    write_message_file(tmp_path, "locked and large", [1], tail=padding)
    monkeypatch.setattr(files, "read", guarded_read)
    with overriding(spark, {SPLIT_BYTES.key: "1000000"}):
        results = sorted(
            records(inspection.verify_files(spark, tmp_path)),
            key=lambda row: row["file_name"],
        )
    assert [row["fault"] for row in results] == [
        "invalid",
        "truncated",
        "invalid",
        "unreadable",
        "unreadable",
    ]
    assert [row["n_records"] for row in results] == [1, 1, 1, 0, 0]


def test_audit_handles_deeply_nested_report_with_non_numeric_draught(spark, tmp_path):
    record_prefix = pack({"mmsi": [], "draught": "n/a", "deep": None})[:-1]
    source = write_message_file(
        tmp_path, "f", [], tail=record_prefix + b"\x91" * 5000 + b"\x07"
    )
    audit.write_audit(list_files(spark, source), f"{tmp_path}/audit.csv")
    assert (tmp_path / "audit.csv").read_text().count(
        "[" * 5000 + "7" + "]" * 5000
    ) == 2


def test_sorted_run_round_trips_structs(spark, tmp_path):
    value_type = "struct<n: int, tags: array<struct<raw: binary>>>"
    values = [
        {"n": n * 7 % 10, "tags": [{"raw": bytes([n])}, None][: n % 3]}
        for n in range(10)
    ] + [None]
    df = frame(spark, f"row_id bigint, value {value_type}", list(enumerate(values)))
    run_df = sorting.read_sorted_run(
        sorting.write_sorted_run(df, str(tmp_path), "value.n", records_per_file=4),
        value_type,
        4,
    )
    sorting.verify_sorted_run(run_df, df, "value.n", 4)
    assert collect_column(run_df, "value", "position") == [
        None,
        *sorted(values[:-1], key=lambda value: value["n"]),
    ]


def test_derived_column_functions_receive_full_messages(spark, tmp_path):
    undeclared = {"b": [-1, -300, 2**63, 0.5, True, None, b"x", "é"]}
    messages = [{"a": [1, "2", None, [3], 4.5], "more": undeclared}, {"a": 1}, {}]
    source = write_message_file(tmp_path, "f", [*messages, "no map"])
    derived = {"whole": (repr, "string")}
    df = typed.rewrite_typed(
        spark, source, f"{tmp_path}/out", {"a": "array<int>"}, derived
    ).rows
    assert collect_column(df, "a", "pos") == [[1, 2, None, None, None], None, None]
    assert collect_column(df, "whole", "pos") == list(map(repr, messages))
