"""File system helpers for mounted folders and remote stores, usable inside Spark tasks.

Message files have colons in their names, which Hadoop's file systems reject, so they are opened
through Arrow. A path without a scheme is treated as locally mounted, regardless of the cluster's default file system.
"""

import atexit
import os
import posixpath
import re
import secrets
from collections.abc import Iterator
from contextlib import contextmanager, suppress

import pyarrow as pa
from pyarrow import fs

_REMOTE_URI_PATTERN = re.compile(
    r"(?!file:)(?P<scheme>[a-z][a-z0-9]*):(?=/)(?://(?P<authority>[^/]*))?(?P<path>.*)",
    re.DOTALL,
)
_FILE_SCHEME_PATTERN = re.compile(r"^file:/+")
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_TEMP_FILE_PREFIX = ".plimsoll-draft-"
_LOCAL_FS = fs.LocalFileSystem()


class _ProcessLocalCache(dict):
    """A cache that pickles as an empty dict, so open connections are not serialized to tasks with this module."""

    def __reduce__(self):
        return dict, ()


_CONNECTIONS: dict[str, tuple[fs.FileSystem, str]] = _ProcessLocalCache()


def absolute_path(path: str | os.PathLike) -> str:
    """Return an absolute path or URI that does not depend on a task's working directory."""
    path = str(path)
    return (
        path
        if _REMOTE_URI_PATTERN.match(path) or _FILE_SCHEME_PATTERN.match(path)
        else os.path.abspath(path)
    )


def qualify_path(path: str | os.PathLike) -> str:
    """Return the path with an explicit scheme, so Spark's writers and this module resolve it the same way."""
    path = absolute_path(path)
    return f"file:{path}" if path.startswith("/") else path


def escape_glob(path: str | os.PathLike) -> str:
    """Qualify the path and escape glob characters so that Spark's readers match it literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", qualify_path(path))


def is_local(path: str) -> bool:
    """Return whether `path` is on a local or mounted file system, where modification times can be set."""
    return not _REMOTE_URI_PATTERN.match(path)


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Return the file system for `path` and the path within that file system."""
    uri_match = _REMOTE_URI_PATTERN.match(path)
    if not uri_match:
        return _LOCAL_FS, os.path.abspath(_FILE_SCHEME_PATTERN.sub("/", path))
    root = f"{_ARROW_SCHEMES.get(uri_match['scheme'], uri_match['scheme'])}://{uri_match['authority'] or ''}/"
    if root not in _CONNECTIONS:
        _CONNECTIONS[root] = fs.FileSystem.from_uri(root)
    filesystem, prefix = _CONNECTIONS[root]
    return filesystem, prefix.rstrip("/") + uri_match["path"]


def info(path: str) -> fs.FileInfo:
    """Return the type, size and modification time of a path, which need not exist."""
    filesystem, fs_path = resolve_filesystem(path)
    return filesystem.get_file_info(fs_path)


def exists(path: str) -> bool:
    """Return whether `path` exists."""
    return info(path).type != fs.FileType.NotFound


def is_folder(path: str) -> bool:
    """Return whether `path` exists and is a folder."""
    return info(path).type == fs.FileType.Directory


def list_folder_names(parent: str) -> list[str]:
    """List the names of the immediate subfolders of `parent`. The list is empty if `parent` does not exist."""
    return [
        entry.base_name
        for entry in _list_entries(parent)
        if entry.type == fs.FileType.Directory
    ]


def list_file_infos(folder: str) -> list[fs.FileInfo]:
    """Like `list_file_names`, but with sizes and modification times, which remote listings include at no extra cost."""
    return [
        entry
        for entry in _list_entries(folder)
        if entry.is_file and not entry.base_name.startswith(_TEMP_FILE_PREFIX)
    ]


def list_file_names(folder: str) -> Iterator[str]:
    """List file names in a folder (non-recursive), excluding temp files left by an interrupted `write_atomic`."""
    if is_local(folder) and is_folder(folder):
        # Unlike Arrow's listing, scandir neither stats every file nor holds all names in memory.
        names = (
            entry.name
            for entry in os.scandir(resolve_filesystem(folder)[1])
            if entry.is_file()
        )
        return (name for name in names if not name.startswith(_TEMP_FILE_PREFIX))
    return (entry.base_name for entry in list_file_infos(folder))


def read(path: str, offset: int = 0, length: int | None = None) -> bytes:
    """Read up to `length` bytes from `offset`, or to EOF by default. Compression is not inferred from the extension."""
    filesystem, fs_path = resolve_filesystem(path)
    with filesystem.open_input_file(fs_path) as source:
        available = source.size() - offset
        if available <= 0:
            return b""
        return source.read_at(
            available if length is None else min(length, available), offset
        )


def make_folder(path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, fs_path = resolve_filesystem(path)
    filesystem.create_dir(fs_path)


def create(path: str) -> pa.NativeFile:
    """Open a new file for writing, creating its parent folder if needed."""
    filesystem, fs_path = resolve_filesystem(path)
    try:
        return filesystem.open_output_stream(fs_path, compression=None)
    except FileNotFoundError:
        filesystem.create_dir(posixpath.dirname(fs_path))
        return filesystem.open_output_stream(fs_path, compression=None)


def move(source: str, target: str) -> None:
    """Move a file to `target`, overwriting any existing file."""
    filesystem, fs_path = resolve_filesystem(source)
    filesystem.move(fs_path, resolve_filesystem(target)[1])


def write_atomic(path: str, content: bytes) -> None:
    """Write a file atomically, so readers see either the old content or the complete new content."""
    temp_path = _temp_path_for(path)
    with create(temp_path) as target:
        target.write(content)
    move(temp_path, path)


def restore(path: str, content: bytes, mtime_ns: int) -> None:
    """Like `write_atomic`, but also set the modification time for local paths. The parent folder must exist."""
    if not is_local(path):
        write_atomic(path, content)
        return
    path = resolve_filesystem(path)[1]
    temp_path = _temp_path_for(path)
    with open(temp_path, "wb") as target:
        target.write(content)
    os.utime(temp_path, ns=(mtime_ns, mtime_ns))
    os.replace(temp_path, path)


@contextmanager
def staging_folder(parent: str) -> Iterator[str]:
    """Create a hidden staging folder for in-progress files and delete it on context exit."""
    folder = posixpath.join(parent, f"_staging-{secrets.token_hex(16)}")
    make_folder(folder)
    try:
        yield folder
    finally:
        _cleanup_temp_folder(folder)


def register_temp_folder(parent: str) -> str:
    """Return a path for a new temp folder and register it for deletion at process exit."""
    folder = posixpath.join(parent, f"scratch-{secrets.token_hex(16)}")
    atexit.register(_cleanup_temp_folder, folder)
    return folder


def _list_entries(folder: str) -> list[fs.FileInfo]:
    filesystem, fs_path = resolve_filesystem(folder)
    return filesystem.get_file_info(fs.FileSelector(fs_path, allow_not_found=True))


def _temp_path_for(path: str) -> str:
    return posixpath.join(
        posixpath.dirname(path), _TEMP_FILE_PREFIX + secrets.token_hex(16)
    )


def _cleanup_temp_folder(folder: str) -> None:
    """Delete a folder; use only on folders this run created. Cleanup errors must not fail a job or mask its error."""
    with suppress(OSError, pa.ArrowException):
        filesystem, fs_path = resolve_filesystem(folder)
        filesystem.delete_dir(fs_path)
