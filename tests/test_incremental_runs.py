"""Tests for incremental ingestion, reruns and failure recovery, using synthetic messages and injected failures."""

import csv
import json

import pytest
from pyspark.sql.functions import lit, raise_error

from plimsoll.jobs import draught, enrichment, polling
from plimsoll.jobs.audit import write_audit
from plimsoll.schema import WEATHER_PARAMETERS
from plimsoll.sources.catalog import list_files
from plimsoll.sources.progress import (
    ProcessedFileLog,
    Run,
    load_watermark,
    save_watermark,
)
from plimsoll.sources.tables import SCHEMAS
from plimsoll.streaming.draught import stream_draught
from tests.support.folders import read_folder_contents, write_message_file, report
from tests.support.frames import (
    assert_same_rows,
    at,
    collect_column,
    frame,
    records,
    stamp,
)
from tests.support.plain_msgpack import Extension, unpack_file


def read_stored_ids(spark, table) -> list[int]:
    return sorted(
        int(row["mmsi"])
        for row in records(draught.read_draught_table(spark, str(table)))
    )


def stop(*_):
    raise RuntimeError("stopped")


def test_extract_rerun_overwrites_only_its_own_output(spark, tmp_path):
    table = tmp_path / "table [1]"
    for name, mmsi in (("a", 1), ("b", 2), ("a", 3)):
        draught.extract_draught(
            spark,
            write_message_file(tmp_path, name, [report(mmsi)]),
            str(table),
            run_date="2024-03-02",
        )
    assert read_stored_ids(spark, table) == [2, 3]
    assert [path.name for path in table.iterdir()] == ["run_date=2024-03-02"]


def test_extract_rerun_overwrites_output_only_on_success(spark, tmp_path, monkeypatch):
    table = tmp_path / "table"
    as_draught_rows = draught.as_draught_rows

    def extract(messages: list) -> None:
        draught.extract_draught(
            spark,
            write_message_file(tmp_path, "a", messages),
            str(table),
            run_date="2024-03-02",
        )

    def inject_task_failure(*args):
        return as_draught_rows(*args).withColumn(
            "mmsi", raise_error(lit("stopped")).cast("string")
        )

    extract([report(1)])
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(draught, "as_draught_rows", inject_task_failure)
        extract([report(2)])
    assert read_stored_ids(spark, table) == [1]
    extract([{"mmsi": 3}])
    assert read_stored_ids(spark, table) == []


def test_extract_writes_nothing_for_empty_or_missing_source(spark, tmp_path):
    for source in ([], [f"{tmp_path}/gone"]):
        result = draught.extract_draught(
            spark, source, f"{tmp_path}/table", f"{tmp_path}/audit.csv"
        )
        assert (result.rows.count(), result.faults().count()) == (0, len(source))
    assert not list(tmp_path.iterdir())


def test_audit_scans_past_initial_files_for_first_draught_report(
    spark, tmp_path, tiny_limits
):
    for i in range(20):
        write_message_file(tmp_path / "feed", f"{i:02d}", [{}, {"mmsi": i}], mtime=5)
    latest_file = write_message_file(
        tmp_path / "feed", "large", list(map(report, range(100))), mtime=10.25
    )
    write_audit(list_files(spark, tmp_path / "feed"), f"{tmp_path}/audit.csv")
    file_row, *message_rows = csv.reader(
        (tmp_path / "audit.csv").read_text().splitlines()
    )
    assert file_row == [latest_file, "10.25"]
    assert [json.loads(text) for (text,) in message_rows] == [{"mmsi": 0}, report(0)]


def test_watermark_loads_last_row_and_overwrites_on_save(tmp_path):
    path = tmp_path / "mark.csv"
    assert load_watermark(str(path)) == 0
    path.write_text('a,30.0\n"b,c",20.5\n\n')
    assert load_watermark(str(path)) == 20.5
    save_watermark(str(path), "d,e", 1709251200.123)
    assert path.read_text().splitlines() == ['"d,e",1709251200.123']


def test_watermark_ingestion_is_exactly_once_with_deferred_files_and_failure(
    spark, tmp_path, monkeypatch
):
    feed = tmp_path / "feed"
    table = tmp_path / "out/table"
    watermark_path = f"{tmp_path}/out/mark.csv"

    def ingest():
        return draught.ingest_since_watermark(
            spark, feed, str(table), watermark_path, f"{tmp_path}/out/audit.csv"
        )

    for mtime in (10, 20, 30):
        write_message_file(feed, f"f{mtime}", [report(mtime)], mtime)
    ingest()
    assert (read_stored_ids(spark, table), load_watermark(watermark_path)) == (
        [10, 20],
        20,
    )

    output_snapshot = read_folder_contents(tmp_path / "out")
    assert ingest() is None
    assert read_folder_contents(tmp_path / "out") == output_snapshot

    write_message_file(feed, "f40", [report(40)], 40)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(draught, "write_audit", stop)
        ingest()
    assert load_watermark(watermark_path) == 20
    write_message_file(feed, "f50", [report(50)], 50)
    ingest()
    assert read_stored_ids(spark, table) == [10, 20, 30, 40]


def test_rejects_same_path_for_audit_and_watermark(spark, tmp_path):
    with pytest.raises(ValueError, match="own path"):
        draught.ingest_since_watermark(
            spark,
            tmp_path,
            f"{tmp_path}/t",
            f"{tmp_path}/same",
            f"file:{tmp_path}/./same",
        )


def test_processed_file_log_handles_late_files_and_failed_commit(
    spark, tmp_path, monkeypatch
):
    feed = tmp_path / "feed"
    table = f"{tmp_path}/table"
    log_path = f"{tmp_path}/ledger"
    for mtime in (20, 30):
        write_message_file(feed, f"f{mtime}", [report(mtime)], mtime)
    draught.ingest_new_files(spark, feed, table, log_path, run_date="2024-03-01")

    write_message_file(feed, "late", [report(10)], 10)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(ProcessedFileLog, "commit", stop)
        draught.ingest_new_files(spark, feed, table, log_path, run_date="2024-03-01")
    draught.ingest_new_files(spark, feed, table, log_path, run_date="2024-03-02")
    assert read_stored_ids(spark, table) == [10, 20]

    for _ in range(2):
        draught.ingest_new_files(spark, feed, table, log_path, hold_newest=False)
    assert read_stored_ids(spark, table) == [10, 20, 30]
    assert collect_column(
        ProcessedFileLog(spark, log_path).taken(), "file_name", "run_no"
    ) == ["f20", "late", "f30"]


def test_stream_ingests_only_new_files_and_replays_without_duplicates(spark, tmp_path):
    feed = tmp_path / "feed"
    table = tmp_path / "table"
    for mmsi in (1, 2):
        write_message_file(feed, f"2024-03-01T00:00+00:00 {mmsi}", [report(mmsi)])
    stream_draught(spark, str(feed), str(table), files_per_batch=1)
    # Delete the last micro-batch's commit file so Spark treats it as interrupted and replays it.
    for path in (table / "_stream/_checkpoint/commits").glob("*1*"):
        path.unlink()
    write_message_file(feed, "_very old [1]", [report(3)], mtime=1)
    stream_draught(spark, str(feed), str(table))
    assert read_stored_ids(spark, table) == [1, 2, 3]


def test_enrichment_preserves_other_fields_and_previous_runs(
    spark, tmp_path, monkeypatch
):
    weather_df = frame(
        spark,
        SCHEMAS["weather_nodes"],
        [("Temperature", at(0), 50.0, 1.0, at(-60), 280.0)],
    )
    message = {
        "lat": 50,
        "lon": "1.0",
        "timestamp": stamp(0),
        "odd": [b"\xff", Extension(b"\x01a"), 2**64 - 1],
    }
    feed = tmp_path / "feed"
    out = tmp_path / "out"
    log_path = f"{tmp_path}/ledger"

    def read_output(folder: str) -> list[dict]:
        return [
            record.fields
            for content in read_folder_contents(out / folder).values()
            for record in unpack_file(content)[0]
        ]

    write_message_file(feed, "a", [message | {"Temperature": "stale"}, {"lat": 50}])
    enrichment.enrich_new_files(
        spark, feed, weather_df, str(out), log_path, hold_newest=False
    )
    first_run_output = read_folder_contents(out / "run-1")
    assert read_output("run-1") == [
        message | dict.fromkeys(WEATHER_PARAMETERS.values()) | {"Temperature": 280.0}
    ]

    write_message_file(feed, "b", [message, message], mtime=1)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(ProcessedFileLog, "commit", stop)
        enrichment.enrich_new_files(spark, feed, weather_df, str(out), log_path)
    result = enrichment.enrich_new_files(spark, feed, weather_df, str(out), log_path)
    assert (
        len(read_output("run-2")),
        collect_column(result.rows, "n_written", "file_name"),
    ) == (2, [2])
    assert read_folder_contents(out / "run-1") == first_run_output

    for sources in (feed, feed / "a"):
        enrichment.enrich_archive(spark, sources, weather_df, f"{out}/whole")
    assert read_output("whole") == read_output("run-1")


def test_incremental_polling_matches_batch_and_is_idempotent(spark, tmp_path):
    mtimes_per_poll = [{"a": 1, "b": 2}, {"a": 3, "b": 2, "c": 4}, {"late": 0, "c": 4}]
    rows = [
        (at(i), name, at(mtime), 5)
        for i, mtimes in enumerate(mtimes_per_poll)
        for name, mtime in mtimes.items()
    ]
    listings_df = frame(spark, SCHEMAS["folder_listings"], rows)
    polls = [listings_df.filter(listings_df.polled_at == at(i)) for i in range(3)]

    for poll_df in (*polls, polls[1]):
        ingested_df = polling.ingest_file_versions(poll_df, f"{tmp_path}/stepwise")
    assert_same_rows(
        ingested_df, polling.ingest_file_versions(listings_df, f"{tmp_path}/at once")
    )
    assert ingested_df.count() == 4

    runs = [
        row
        for poll_df in polls
        for row in records(
            polling.advance_watermark(poll_df, f"{tmp_path}/stepwise.csv")
        )
    ]
    assert_same_rows(
        runs, polling.advance_watermark(listings_df, f"{tmp_path}/at once.csv")
    )
    assert load_watermark(f"{tmp_path}/at once.csv") == at(4).timestamp()


def test_run_id_rejects_path_traversal():
    with pytest.raises(ValueError):
        Run.labelled(run_id="../other")
