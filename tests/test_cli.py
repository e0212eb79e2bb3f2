"""Smoke tests that run each CLI command on a small folder of synthetic messages."""

import os

import pytest

from plimsoll.cli import main
from tests.support.folders import write_message_file, report


@pytest.mark.parametrize(
    ("command", "shown", "written"),
    [
        (
            "extract-draught feed/a feed/b --output out --audit out/_audit.csv",
            "257",
            "_audit.csv",
        ),
        (
            "ingest-draught feed --output out --mark mark.csv --run-date 2024-03-02",
            "257",
            "run_date=2024-03-02",
        ),
        (
            "ingest-draught feed --output out --ledger ledger --drain",
            "258",
            "run_date=*",
        ),
        ("stream-draught feed --output out", "258", "run_date=*"),
        (
            "enrich feed --output out --weather {tables}/weather_nodes.parquet",
            "ais-0.msgpack",
            "ais-0.msgpack",
        ),
        (
            "filter feed --output out --keys lat",
            "test-output-0.msgpack",
            "test-output-0.msgpack",
        ),
        ("copy feed --output out/copy.%s", "copy.1", "copy.1"),
        ("compact feed --output out/%s.all --records-per-file 2", "1.all", "1.all"),
        ("sort feed --output out", "258", "sorted-0.msgpack"),
        ("group feed --output out", "258", "_versions"),
        ("query count_rows {tables} --output out", "n_rows", "*.parquet"),
        ("verify feed", "invalid", None),
    ],
)
def test_command_produces_expected_output(
    spark, tmp_path, monkeypatch, capsys, command, shown, written
):
    write_message_file(
        tmp_path / "feed",
        "a",
        [report(257), report(257) | {"lat": 50.1, "lon": -12.9}],
        mtime=1,
    )
    write_message_file(tmp_path / "feed", "b", [report(258)], mtime=2, tail=b"\xc1")
    monkeypatch.chdir(tmp_path)
    main(
        [
            arg.format(tables=os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
            for arg in command.split()
        ]
    )
    assert shown in capsys.readouterr().out
    assert not written or list((tmp_path / "out").glob(written))
