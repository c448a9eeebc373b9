"""Binary files in a folder that the whole cluster shares, on any file system Arrow knows."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyarrow import fs


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, colon, rest = uri.partition(":")
    if not colon or scheme == "file":
        return fs.LocalFileSystem(), "/" + (rest if colon else uri).lstrip("/")
    return fs.FileSystem.from_uri(uri)


def write_file(uri: str, blocks: Iterable[bytes]) -> int:
    """Write blocks one after another; returns the number of bytes."""
    store, path = _located(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    size = 0
    with store.open_output_stream(path) as out:
        for block in blocks:
            out.write(block)
            size += len(block)
    return size


def map_file(uri: str) -> pa.Buffer:
    """The file's bytes: mapped into memory where the folder is mounted, else read."""
    store, path = _located(uri)
    if isinstance(store, fs.LocalFileSystem):
        return pa.memory_map(path).read_buffer()
    with store.open_input_file(path) as f:
        return f.read_buffer()
