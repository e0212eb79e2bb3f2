"""Tests for tables that are updated in place, using synthetic rows and simulated failures."""

import datetime

import pytest
from pyspark.sql.functions import assert_true, col

from plimsoll.jobs import cleaning, history, register
from plimsoll.sources.store import StoredTable
from plimsoll.sources.tables import SCHEMAS
from tests.support.folders import read_folder_contents
from tests.support.frames import (
    assert_same_rows,
    at,
    collect_column,
    frame,
    make_messages_df,
    records,
    stamp,
)

ROWS = "key int, part int, value string"
MARCH_DATES = [datetime.date(2024, 3, day) for day in range(1, 4)]


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = StoredTable(spark, f"{tmp_path}/a [table]", "part")
    table.upsert(
        frame(
            spark,
            ROWS,
            [(1, 1, "old"), (2, 1, "kept"), (3, 2, "apart"), (4, None, "old")],
        ),
        ["key"],
    )
    unaffected_files = table.read({"2"}).inputFiles()
    snapshot_df = table.read()
    table.upsert(frame(spark, ROWS, [(1, 1, "new"), (4, None, "new")]), ["key"])
    assert collect_column(table.read(), "value", "key") == [
        "new",
        "kept",
        "apart",
        "new",
    ]
    assert collect_column(snapshot_df, "value", "key") == [
        "old",
        "kept",
        "apart",
        "old",
    ]
    assert table.read({"2"}).inputFiles() == unaffected_files
    assert len(table.superseded()) == 2


def test_failed_update_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(100).filter(assert_true(col("id") < 99, "stopped").isNull())
        )
    assert collect_column(table.read(), "id", "id") == [0, 1, 2]


def test_replayed_batch_overwrites_previous_attempt(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    for batch_id in (0, 1, 1):
        table.in_batch(batch_id).append(spark.range(batch_id, batch_id + 1))
    assert collect_column(table.read(), "id", "id") == [0, 1]


def test_reading_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()


def test_backfill_is_idempotent_and_preserves_other_partitions(spark, tmp_path):
    history_df = frame(
        spark,
        SCHEMAS["draught_history"],
        [{"run_date": day, "mmsi": "old"} for day in MARCH_DATES[:2]] * 2,
    )
    history.overwrite_run_date_partitions(history_df, str(tmp_path))
    original_contents = read_folder_contents(tmp_path / "run_date=2024-03-01")
    for run_id in (None, "given"):
        summary = history.backfill(
            make_messages_df(spark, [{"mmsi": "new", "draught": 2.0}]),
            str(tmp_path),
            run_id,
        )
        assert collect_column(summary, "n_rows", "run_date") == [2, 1]
        assert collect_column(summary, "replaced", "run_date") == [False, True]
    assert read_folder_contents(tmp_path / "run_date=2024-03-01") == original_contents


def test_repeated_merge_changes_only_action_column(spark, tmp_path):
    existing = [
        {"run_date": day, "mmsi": mmsi, "timestamp": "t", "draught": 1.0}
        for day in MARCH_DATES
        for mmsi in ("a", None)
    ]
    updates = [
        {"mmsi": mmsi, "timestamp": "t", "draught": draught}
        for mmsi in ("a", "b", None)
        for draught in (2.0, 3.0)
    ]
    history.create_history_table(
        frame(spark, SCHEMAS["draught_history"], existing), f"{tmp_path}/table"
    )
    first_merge, second_merge = (
        history.merge_reports(
            make_messages_df(spark, updates), f"{tmp_path}/table", f"{tmp_path}/aside"
        )
        for _ in range(2)
    )
    assert sorted((row["action"], row["draught"]) for row in records(first_merge)) == [
        ("inserted", 3.0),
        *[("kept", 1.0)] * 3,
        ("updated", 3.0),
    ]
    assert_same_rows(second_merge.drop("action"), first_merge.drop("action"))
    assert collect_column(StoredTable(spark, f"{tmp_path}/aside").read(), "msg_id") == [
        4,
        5,
    ]


def test_register_ignores_load_order_duplicates_and_unknown_values(spark, tmp_path):
    low_precedence_df = make_messages_df(
        spark, [{"mmsi": "a", "timestamp": stamp(1), "draught": 9.0, "length": 80.0}]
    )
    high_precedence_df = make_messages_df(
        spark,
        [
            {"mmsi": "a", "timestamp": stamp(1), "draught": 2.0},
            {"mmsi": "a", "timestamp": stamp(5), "draught": 0.0},
        ],
    )
    for reports, precedence in (
        (high_precedence_df, 1),
        (low_precedence_df, 0),
        (high_precedence_df, 1),
    ):
        register.update_register(reports, str(tmp_path), precedence)
    assert records(register.read_register(spark, str(tmp_path))) == [
        {
            "mmsi": "a",
            "first_seen": at(1),
            "last_seen": at(5),
            "ship_type": None,
            "length": 80.0,
            "draught": 2.0,
        }
    ]


def test_split_by_quality_preserves_full_rows_and_counts_problems(spark, tmp_path):
    valid = {"mmsi": "123456789", "timestamp": stamp(0), "text": "whole"}
    messages = make_messages_df(
        spark,
        [valid, valid | {"mmsi": "7"}, valid | {"mmsi": "", "nil_keys": ["draught"]}],
    )
    counts = cleaning.split_by_quality(
        messages, f"{tmp_path}/clean", f"{tmp_path}/aside"
    )
    assert {problem: count for problem, count in counts.items() if count} == {
        "bad_mmsi": 2,
        "bad_draught": 1,
    }
    assert_same_rows(
        StoredTable(spark, f"{tmp_path}/clean").read(), messages.filter("msg_id = 0")
    )
    assert_same_rows(
        StoredTable(spark, f"{tmp_path}/aside").read().drop("problems"),
        messages.filter("msg_id > 0"),
    )
