"""Check that remote folders are catalogued without per-file lookups. A local folder simulates the remote store."""

import os

import pyarrow as pa
from pyarrow import fs

from plimsoll.sources import catalog, files


def test_remote_listing_avoids_per_file_lookups(tmp_path, monkeypatch):
    (tmp_path / "feed" / "older").mkdir(parents=True)
    for name in ("a", "_bb", ".plimsoll-draft-1", "older/c"):
        (tmp_path / "feed" / name).write_text(name)
        os.utime(tmp_path / "feed" / name, (7, 7))
    monkeypatch.setitem(
        files._CONNECTIONS, "s3://bucket/", (fs.LocalFileSystem(), str(tmp_path))
    )
    monkeypatch.delattr(files, "info")

    listed = pa.Table.from_batches(
        catalog._list_remote_folders([pa.record_batch({"path": ["s3a://bucket/feed"]})])
    )
    assert listed.sort_by("path").to_pylist() == [
        {
            "path": f"s3a://bucket/feed/{name}",
            "mtime_micros": 7_000_000,
            "size_bytes": len(name),
        }
        for name in ("_bb", "a")
    ]


def test_empty_remote_folder_lists_no_files(spark):
    assert catalog.list_files(spark, "mock:///").n_files == 0
