"""Flat numpy arrays in files that all executors share, opened by memory mapping."""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
import pyarrow.fs


def _located(path: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def new_name(prefix: str = "part") -> str:
    """A file name that no other attempt of the same task can have."""
    return f"{prefix}-{uuid.uuid4().hex}"


def open_output(path: str) -> pa.NativeFile:
    store, name = _located(path)
    store.create_dir(name.rpartition("/")[0], recursive=True)
    return store.open_output_stream(name)


def write_array(path: str, values: np.ndarray) -> None:
    with open_output(path) as out:
        out.write(np.ascontiguousarray(values))


def read_array(path: str, dtype) -> np.ndarray:
    """The file's values. Local and mounted files are mapped, so only what is looked at is read."""
    store, name = _located(path)
    if isinstance(store, pa.fs.LocalFileSystem):
        with pa.memory_map(name) as mapped:
            return np.frombuffer(mapped.read_buffer(), dtype)
    with store.open_input_file(name) as file:
        return np.frombuffer(file.read_buffer(), dtype)
