"""Helpers for inspecting job outputs and injecting failures mid-run."""

import csv
import io
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.tables import as_tuples


def list_committed_versions(output_dir: str | Path, name: str) -> list[Path]:
    """List the directories of a named output's committed versions, oldest first."""
    return [
        Path(output_dir, name, marker.name)
        for marker in sorted(Path(output_dir, name, "_finished").glob("v*"))
    ]


def list_output_files(output_dir: str | Path, name: str) -> list[Path]:
    """List the part files of a named output's latest committed version, sorted by path."""
    return sorted(list_committed_versions(output_dir, name)[-1].rglob("part-*"))


def read_output_rows(output_dir: str | Path, name: str) -> list[tuple]:
    """Read the rows of a named Parquet output."""
    return [
        row
        for file in list_output_files(output_dir, name)
        for row in as_tuples(pq.read_table(file))
    ]


def read_output_lines(output_dir: str | Path, name: str) -> list[str]:
    """Read the lines of a named text output."""
    return [
        line
        for file in list_output_files(output_dir, name)
        for line in file.read_text("utf-8").splitlines()
    ]


def read_output_csv(
    output_dir: str | Path, name: str, header: list[str] | None = None
) -> list[tuple]:
    """Read a named CSV output with Python's ``csv`` module; if ``header`` is given, every file must start with it."""
    records = []
    for file in list_output_files(output_dir, name):
        reader = csv.reader(io.StringIO(file.read_bytes().decode("utf-8"), newline=""))
        assert header is None or next(reader) == header
        records += map(tuple, reader)
    return records


def write_files(folder: Path, files: dict[str, str | bytes]) -> str:
    """Write files at paths relative to ``folder``, encoding text as UTF-8 without newline translation."""
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


@contextmanager
def stopping_at(owner: object, name: str) -> Iterator[pytest.ExceptionInfo]:
    """Patch the function ``name`` on ``owner`` to raise, and assert that the block fails with the injected error."""

    def fail(*_, **__):
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception
    ) as exc_info:
        monkeypatch.setattr(owner, name, fail)
        yield exc_info
    assert "stopped by the test" in f"{exc_info.value} {exc_info.value.__cause__}"
