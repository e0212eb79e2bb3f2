"""Test helpers for writing message files and decoding them with the reference codec."""

import os
from pathlib import Path

from tests.support.frames import read_table_rows
from tests.support.plain_msgpack import Record, draught_row, pack, unpack_file


def write_message_file(
    folder: Path, name: str, values: list, mtime: float | None = None, tail: bytes = b""
) -> str:
    """Write the values to a MessagePack file and return its path. Append `tail` to simulate corruption."""
    folder.mkdir(parents=True, exist_ok=True)
    path = folder / name
    path.write_bytes(b"".join(map(pack, values)) + tail)
    if mtime is not None:
        os.utime(path, (mtime, mtime))
    return str(path)


def report(mmsi: int) -> dict:
    return {"mmsi": mmsi, "draught": 7.5, "timestamp": "2024-03-01T00:00:00Z"}


def read_folder_contents(folder: Path) -> dict[str, bytes]:
    """Read all files under a folder recursively, keyed by relative path."""
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.rglob("*")
        if path.is_file()
    }


def feed(data_dir: str) -> list[dict]:
    """Return the `feed_files` rows sorted by file name, adding decoded `records` and any decode error as `fault`."""
    rows = sorted(
        read_table_rows(data_dir, "feed_files"), key=lambda row: row["file_name"]
    )
    return [
        row
        | dict(zip(("records", "fault"), unpack_file(row["content"], row["file_name"])))
        for row in rows
    ]


def get_messages_with_keys(files: list[dict], *keys: str) -> list[Record]:
    return [record for file in files for record in file["records"] if record.has(*keys)]


def draught_rows(files: list[dict]) -> list[dict]:
    return list(map(draught_row, get_messages_with_keys(files, "mmsi", "draught")))
