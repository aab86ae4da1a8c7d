"""File access from Python tasks, where Spark's Hadoop file systems are not available."""

import os
from collections.abc import Iterator
from functools import lru_cache

from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem

from tomekin.workers import register_pickle_by_value

register_pickle_by_value(__name__)


def resolve(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI from ``storage.qualify_path`` to a PyArrow file system and path."""
    if uri.startswith("file:"):
        return LocalFileSystem(), uri.removeprefix("file:")
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def is_reachable(uri: str) -> bool:
    """Return whether PyArrow supports the URI's file system and can access it."""
    return get_file_type(uri) is not None


def get_file_type(uri: str) -> FileType | None:
    """Return the file type at ``uri``, or None if PyArrow cannot access it."""
    try:
        return FileSystemCache().info(uri).type
    except (OSError, ValueError, NotImplementedError):
        return None


class FileSystemCache:
    """File access by URI that reuses one connection per store across all the files a task accesses."""

    def __init__(self) -> None:
        self._connect = lru_cache(resolve)

    def info(self, uri: str) -> FileInfo:
        """Return the type, size and modification time of ``uri`` without opening it."""
        file_system, path = self._locate(uri)
        return file_system.get_file_info(path)

    def entries(self, folder: str) -> Iterator[FileInfo]:
        """Yield the name and type of each direct child of ``folder``, plus size and modification time if available.

        Object store listings include both. Local listings omit them, but are streamed rather than held in memory.
        """
        file_system, path = self._locate(folder)
        if isinstance(file_system, LocalFileSystem):
            with os.scandir(path) as dir_entries:
                yield from (
                    FileInfo(entry.path, _type_of(entry)) for entry in dir_entries
                )
        else:
            yield from file_system.get_file_info(FileSelector(path))

    def read(self, uri: str) -> bytes:
        """Read the entire file as bytes."""
        file_system, path = self._locate(uri)
        with file_system.open_input_stream(path, compression=None) as stream:
            return stream.read()

    def _locate(self, uri: str) -> tuple[FileSystem, str]:
        """Return the file system and path. Parse only the scheme and authority, as paths may contain any character."""
        if uri.startswith("file:"):
            return self._connect("file:")[0], uri.removeprefix("file:")
        scheme, _, rest = uri.partition("://")
        authority, _, path = rest.partition("/")
        file_system, root = self._connect(f"{scheme}://{authority}/")
        return file_system, f"{root.rstrip('/')}/{path}"


def _type_of(entry: os.DirEntry) -> FileType:
    return (
        FileType.File
        if entry.is_file()
        else FileType.Directory if entry.is_dir() else FileType.Unknown
    )
