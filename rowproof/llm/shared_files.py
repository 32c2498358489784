"""Direct binary file I/O from tasks, on a shared mount or any filesystem supported by Arrow."""

from __future__ import annotations

from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    return (
        fs.FileSystem.from_uri(uri)
        if urlparse(uri).scheme
        else (fs.LocalFileSystem(), uri)
    )


def create(uri: str) -> pa.NativeFile:
    filesystem, path = _locate(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    return filesystem.open_output_stream(path, compression=None)


def open_file(uri: str) -> pa.NativeFile:
    filesystem, path = _locate(uri)
    return filesystem.open_input_file(path)


class MappedArray:
    """Random access to a file-backed numeric array, using memory mapping on a mount and range reads elsewhere."""

    def __init__(self, uri: str, dtype: str):
        filesystem, path = _locate(uri)
        self._file = (
            pa.memory_map(path)
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem.open_input_file(path)
        )
        self._dtype = np.dtype(dtype)

    def __enter__(self) -> MappedArray:
        return self

    def __exit__(self, *error: object) -> None:
        self._file.close()

    def read(self, start: int, end: int) -> np.ndarray:
        self._file.seek(int(start) * self._dtype.itemsize)
        return np.frombuffer(
            self._file.read_buffer(int(end - start) * self._dtype.itemsize), self._dtype
        )
