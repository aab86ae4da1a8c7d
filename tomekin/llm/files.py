"""Streaming binary file I/O for tasks. Uses PyArrow because Spark has no binary file writer."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

from tomekin.sources import storage, task_files


def create_output_dir(spark: SparkSession, folder: str) -> str:
    """Create ``folder``, which must be missing or empty, and return its fully qualified URI for use in tasks."""
    if storage.children(spark, folder):
        raise FileExistsError(f"{folder} is not empty; give a new folder.")
    storage.make_folder(spark, folder)
    return storage.qualify_path(spark, folder)


@contextmanager
def create(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success. A retried task overwrites the whole file."""
    file_system, path = task_files.resolve(folder)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    file_system.move(temp_path, f"{path}/{name}")


def open_stream(uri: str) -> pa.NativeFile:
    """Open a file for sequential reading, decompressing it if its name ends in ``.gz``."""
    file_system, path = task_files.resolve(uri)
    return file_system.open_input_stream(
        path, compression="gzip" if uri.endswith(".gz") else None, buffer_size=2**20
    )
