"""A streaming job's output table must not depend on message order, batching or restarts."""

import os
import shutil
import time
from pathlib import Path

import pytest

from plimsoll.plans import streams, streams_sql
from plimsoll.sources.store import StoredTable
from plimsoll.sources.tables import SCHEMAS, read_forecasts, read_messages, stream_table
from plimsoll.streaming import feed, readings, vessels
from tests.support.frames import (
    assert_same_rows,
    at,
    collect_column,
    make_messages_df,
    records,
    run_sql,
    stamp,
)

JOBS = {
    feed.deduplicate: streams_sql.DISTINCT_REPORTS,
    feed.count_hourly_traffic: streams_sql.HOURLY_TRAFFIC,
    feed.enrich_with_weather: streams_sql.TIMED_WEATHER,
    vessels.track_vessel_state: streams_sql.VESSEL_STATES,
    vessels.track_sessions: streams_sql.SESSIONS,
    readings.alert_on_changes: streams_sql.DRAUGHT_CHANGES,
    readings.locate_readings: streams_sql.LOCATED_READINGS,
}


def delete_last_commit(output_dir: Path) -> None:
    """Delete each checkpoint's last commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in output_dir.rglob("commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def deliver(spark, tmp_path):
    """Append messages to the streaming source, run a job on the new data, and return its output table."""

    def append_and_run(job, messages: list[dict]):
        make_messages_df(spark, messages).write.parquet(
            f"{tmp_path}/live", mode="append"
        )
        return job(
            spark.readStream.schema(SCHEMAS["ais_messages"]).parquet(
                f"{tmp_path}/live"
            ),
            f"{tmp_path}/out",
        )

    return append_and_run


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_stream_matches_batch_query_despite_reordering_and_replay(
    spark, rough_dir, tmp_path, job
):
    source_dir = tmp_path / "ais_messages.parquet"
    source_dir.mkdir()
    static_inputs = (
        [read_forecasts(spark, rough_dir)] if job is feed.enrich_with_weather else []
    )
    for parts, days_old in (([0, 1], 0), ([2], 30)):
        delete_last_commit(tmp_path / "out")
        for part in parts:
            copied_path = shutil.copy(
                f"{rough_dir}/ais_messages.parquet/{part}.parquet", source_dir
            )
            os.utime(copied_path, (time.time() - 86_400 * days_old,) * 2)
        result_df = job(
            stream_table(spark, str(tmp_path), "ais_messages", batch_bytes=1),
            *static_inputs,
            f"{tmp_path}/out",
        )
    expected = run_sql(rough_dir, JOBS[job])
    assert_same_rows(result_df.select(*expected[0]), expected)


def test_deduplicated_report_keeps_one_of_its_source_msg_ids(spark, data_dir):
    reports = streams.stream_dedupe(spark, data_dir)
    assert_same_rows(
        reports.drop("msg_id"), run_sql(data_dir, streams_sql.DISTINCT_REPORTS)
    )
    assert reports.subtract(
        read_messages(spark, data_dir).select(*reports.columns)
    ).isEmpty()


def test_late_reading_retracts_alert_across_multiple_days(deliver):
    def make_reading(msg_id: int, day: int, draught: float) -> dict:
        return {
            "msg_id": msg_id,
            "mmsi": "a",
            "timestamp": stamp(1440 * day),
            "draught": draught,
        }

    assert (
        deliver(
            readings.alert_on_changes,
            [make_reading(1, 0, 4.0), make_reading(2, 9, 4.6)],
        ).count()
        == 1
    )
    assert deliver(readings.alert_on_changes, [make_reading(3, 5, 4.3)]).isEmpty()
    corrected_alerts = deliver(readings.alert_on_changes, [make_reading(4, 5, 9.0)])
    assert collect_column(corrected_alerts, "previous_draught", "event_time") == [
        4.0,
        9.0,
    ]


def test_late_fix_locates_reading_across_midnight(deliver):
    fix = {"mmsi": "a", "lat": 1.0, "lon": 2.0}
    batches = [
        [{"msg_id": 1, "mmsi": "a", "timestamp": stamp(-1), "draught": 4.0}],
        [fix | {"msg_id": 2, "timestamp": stamp(9)}],
        [fix | {"msg_id": 3, "timestamp": stamp(-11)}],
    ]
    assert [
        collect_column(deliver(readings.locate_readings, batch), "fix_id")
        for batch in batches
    ] == [[None], [2], [3]]


def test_late_message_merges_two_sessions(deliver):
    messages = [{"mmsi": "a", "received_at": at(minute)} for minute in (-20, 40)]
    assert deliver(vessels.track_sessions, messages).count() == 2
    assert records(
        deliver(vessels.track_sessions, [{"mmsi": "a", "received_at": at(10)}])
    ) == [{"mmsi": "a", "start_time": at(-20), "end_time": at(40), "n_messages": 3}]


def test_late_future_and_invalid_timestamps_go_to_side_output(spark, tmp_path, deliver):
    timestamps = [
        stamp(0),
        stamp(-60),
        stamp(-60.01),
        stamp(0.01),
        "2043-01-01T00:00:00Z",
        "junk",
        None,
    ]
    counts = deliver(
        feed.count_hourly_traffic,
        [{"timestamp": timestamp} for timestamp in timestamps],
    )
    assert collect_column(counts, "hour_start", "hour_start") == [at(-60), at(0)]
    assert (
        collect_column(
            StoredTable(spark, f"{tmp_path}/out/untimely").read(), "timestamp"
        )
        == timestamps[2:]
    )
