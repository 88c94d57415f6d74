"""Flat files of token ids, read and written by tasks on any file system that Arrow reaches.

A path without a scheme is on this machine's own disk, so jobs give their tasks a ``full_path``.
"""

import contextlib
import os
import posixpath
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    if "://" not in path:
        return fs.LocalFileSystem(), os.path.abspath(path)
    return fs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))


def open_input_file(path: str) -> pa.NativeFile:
    system, location = _resolve_filesystem(path)
    return system.open_input_file(location)


def read_tokens(file: pa.NativeFile, dtype: str, first: int, count: int) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    return np.frombuffer(file.read_at(count * width, first * width), dtype, count)


@contextlib.contextmanager
def created(path: str) -> Iterator[pa.NativeFile]:
    """A file that gets its name only once it is whole, so a lost or repeated task does no harm."""
    system, location = _resolve_filesystem(path)
    folder, name = posixpath.split(location)
    system.create_dir(folder)
    unfinished = f"{folder}/_{name}.{uuid.uuid4().hex}"
    with system.open_output_stream(unfinished, compression=None) as file:
        yield file
    system.move(unfinished, location)
