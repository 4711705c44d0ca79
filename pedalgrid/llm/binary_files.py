"""Raw files that tasks write and read, on any file system that PyArrow knows (file, hdfs, s3, gs, abfs)."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    scheme, separator, rest = path.partition(":/")
    if not separator:
        return fs.LocalFileSystem(), path
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:/{rest}" if scheme == "s3a" else path)


def require_empty_folder(folder: str) -> None:
    """Refuse to write where something is stored already."""
    files, location = _resolve_filesystem(folder)
    if files.get_file_info(fs.FileSelector(location, allow_not_found=True)):
        raise FileExistsError(f"{folder} is not empty")


@contextmanager
def create(path: str) -> Iterator[pa.NativeFile]:
    """Write a file that appears whole or not at all, so that a task can be lost or run twice."""
    files, location = _resolve_filesystem(path)
    folder = location.rpartition("/")[0]
    staging = f"{folder}/_staging-{uuid.uuid4().hex}"
    files.create_dir(folder)
    with files.open_output_stream(staging, compression=None) as stream:
        yield stream
    files.move(staging, location)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for reading at any offset."""
    files, location = _resolve_filesystem(path)
    return files.open_input_file(location)


def read_bytes(path: str) -> bytes:
    with open_file(path) as stream:
        return stream.read()


def write_bytes(path: str, content: bytes) -> None:
    with create(path) as stream:
        stream.write(content)
