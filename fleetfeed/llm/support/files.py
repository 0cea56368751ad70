"""Binary file I/O for shared storage and task-local spill files."""

import os
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyarrow import fs


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


@contextmanager
def published(uri: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and move it to `uri` on success.

    Each task attempt writes to a unique hidden path, so failed or retried attempts cannot
    corrupt the output.
    """
    filesystem, path = _resolve_uri(uri)
    directory, _, filename = path.rpartition("/")
    temp_path = f"{directory}/.{filename}.{uuid.uuid4().hex}"
    filesystem.create_dir(directory)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file in shared storage for random-access reads."""
    filesystem, path = _resolve_uri(uri)
    return filesystem.open_input_file(path)


def memory_map_file(uri: str) -> np.ndarray:
    """Memory-map a file as a byte array, first downloading it to a spill file if it is remote."""
    filesystem, path = _resolve_uri(uri)
    if isinstance(filesystem, fs.LocalFileSystem):
        return np.asarray(np.memmap(path, np.uint8, "r"))
    with filesystem.open_input_file(path) as source, _create_spill_file() as local_copy:
        shutil.copyfileobj(source, local_copy)
        local_copy.flush()
        return np.asarray(np.memmap(local_copy, np.uint8, "r"))


def _create_spill_file() -> BinaryIO:
    """Create an anonymous temp file in a Spark local directory, deleted once no longer in use."""
    local_dirs = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")
    return tempfile.TemporaryFile(dir=local_dirs[os.getpid() % len(local_dirs)] or None)


def disk_array(length: int, dtype: DTypeLike) -> np.ndarray:
    """Allocate a zero-filled array backed by a spill file. Only pages in use consume memory."""
    with _create_spill_file() as file:
        return np.asarray(np.memmap(file, dtype, "w+", shape=max(length, 1)))[:length]


class AppendableDiskArray:
    """An append-only array backed by a spill file."""

    def __init__(self, dtype: DTypeLike):
        self._dtype = dtype
        self._file = _create_spill_file()
        self.length = 0

    def append(self, values: np.ndarray) -> None:
        self._file.write(np.asarray(values, self._dtype).tobytes())
        self.length += len(values)

    def finished(self) -> np.ndarray:
        """Close the array to further appends and return its values, memory-mapped."""
        with self._file as file:
            file.flush()
            if not self.length:
                return np.zeros(0, self._dtype)
            return np.asarray(np.memmap(file, self._dtype, "r"))
