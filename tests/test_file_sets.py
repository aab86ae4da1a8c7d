"""Tests for distributed file listing and lazy file reads."""

import json
import os
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest

from tests.support.compare import assert_rows, collect_sorted_rows
from tests.support.outputs import write_files
from tests.support.tables import timestamp_at_day
from tomekin.errors import MissingInputError
from tomekin.plans import vectors
from tomekin.plans.run import Inputs
from tomekin.sources import file_sets, storage, tables, task_files, text_files
from tomekin.sources.file_sets import FileSet


@pytest.fixture(params=["by tasks", "by Spark's readers"])
def in_reach(request, monkeypatch) -> bool:
    if request.param == "by tasks":
        monkeypatch.delattr(storage, "files_of_scan")
    else:
        monkeypatch.setattr(FileSet, "is_in_reach", False)
    return request.param == "by tasks"


def vector(*indices: int) -> str:
    return json.dumps(
        {
            "size": 9,
            "nnz": len(indices),
            "data": [2] * len(indices),
            "index": indices,
            "default": 0,
        },
        indent=1,
    )


def test_read_file_tree_includes_nested_and_empty_files(
    spark, tmp_path, monkeypatch, in_reach
):
    monkeypatch.setattr(file_sets, "FOLDERS_PER_TASK", 1)
    monkeypatch.setattr(file_sets, "REQUESTS_PER_TASK", 1)
    files = {
        "a.txt": "top",
        "1/2/3/4/é [1]*.gz": "deep",
        "1/empty": "",
        "2/x": "x",
        "3/4/50%25+y": "y",
    }
    root = write_files(
        tmp_path / "100% a+b", files | {"_hidden/x": "no", "1/.x.crc": "no"}
    )
    Path(root, "bare").mkdir()
    for name in files:
        os.utime(Path(root, name), (0, timestamp_at_day(3.5).timestamp()))
    expected = [
        (name, text, timestamp_at_day(3.5) if text or in_reach else None)
        for name, text in files.items()
    ]
    assert_rows(text_files.read_file_tree(spark, root), expected)


def test_large_directory_metadata_is_fetched_in_parallel(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(file_sets, "REQUESTS_PER_TASK", 5)
    root = write_files(
        tmp_path,
        {f"{book_id}.txt": "x" * book_id for book_id in range(60)} | {"notes.md": "no"},
    )
    listing_df = FileSet(spark, [f"{root}/*.txt"]).listing
    assert_rows(
        listing_df.select(file_sets.file_name(), "length"),
        [(f"{book_id}.txt", book_id) for book_id in range(60)],
    )
    assert len(listing_df.inputFiles()) == 1 + spark.sparkContext.defaultParallelism


def test_skips_file_deleted_between_listing_passes(tmp_path):
    def run_listing_pass(pending_rows: list[dict]) -> list[dict]:
        batch = pa.RecordBatch.from_pylist(pending_rows).select(["path", "routes"])
        return [
            row
            for result_batch in file_sets._list_file_batches(
                [batch], False, 0, requests=1
            )
            for row in result_batch.to_pylist()
        ]

    root = write_files(tmp_path, dict.fromkeys("abc", "text"))
    deleted_file, remaining_file = [
        row
        for row in run_listing_pass([{"path": f"file:{root}", "routes": [[]]}])
        if row["length"] is None
    ]
    Path(deleted_file["path"].removeprefix("file:")).unlink()
    assert [
        (row["path"], row["length"])
        for row in run_listing_pass([deleted_file, remaining_file])
    ] == [(remaining_file["path"], 4)]


@pytest.mark.parametrize("pattern", ["", "/*.txt"])
def test_find_first_data_file_checks_only_one_entry(spark, tmp_path, pattern):
    root = write_files(tmp_path, {f"{book_id}.txt": "" for book_id in range(50)})
    with patch.object(task_files, "_type_of", wraps=task_files._type_of) as type_of_spy:
        assert storage.find_first_data_file(spark, root + pattern).endswith(".txt")
    assert type_of_spy.call_count == 1


@pytest.mark.parametrize(
    "scheme", ["file:", "viewfs://shelf"], ids=["mounted", "only through Hadoop"]
)
def test_parquet_detection_ignores_hidden_directories(spark, tmp_path, scheme):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.shelf.linkFallback", "file:///"
    )
    root = scheme + write_files(
        tmp_path, {"_spark_metadata/0": "v1", ".staging/1.txt": "", "_SUCCESS": ""}
    )
    assert storage.find_first_data_file(spark, root) is None
    write_files(tmp_path, {"_day=1/part-0.parquet": ""})
    assert tables.is_parquet_location(spark, root)


def test_read_text_files_handles_empty_directory_and_glob_without_recursing(
    spark, tmp_path
):
    assert text_files.read_text_files(spark, str(tmp_path)).isEmpty()
    root = write_files(
        tmp_path, {"1.txt": "one", "2.txt": "", "3.md": "three", "sub/4.txt": "four"}
    )
    assert collect_sorted_rows(
        text_files.read_text_files(spark, root).select("book_id")
    ) == [(1,), (2,), (3,)]
    matched_df = text_files.read_text_files(spark, f"{root}/*.txt")
    assert collect_sorted_rows(matched_df.select("book_id", "text")) == [
        (1, "one"),
        (2, ""),
    ]


def test_file_content_is_read_lazily(spark, tmp_path):
    texts_df = text_files.read_text_files(
        spark, write_files(tmp_path, {"1.txt": "one", "2.txt": "two"})
    )
    (tmp_path / "2.txt").unlink()
    assert collect_sorted_rows(
        texts_df.where("text is not null").select("book_id")
    ) == [(1,), (2,)]
    assert collect_sorted_rows(texts_df.where("book_id = 1").select("text")) == [
        ("one",)
    ]
    with pytest.raises(Exception, match="2.txt"):
        texts_df.collect()


def test_reads_only_selected_files(spark, tmp_path, in_reach):
    file_set = FileSet(
        spark,
        [write_files(tmp_path, {"a[1]": "one", "a1": "gone", "b": "", "c": "gone"})],
    )
    assert file_set.listing.count() == 4
    for name in ("a1", "c"):
        (tmp_path / name).unlink()
    file_names_df = spark.createDataFrame(
        [("a[1]",), ("a[1]",), ("b",), ("d",)], "file_name string"
    )
    assert collect_sorted_rows(file_set.read(only=file_names_df).select("bytes")) == [
        (b"",),
        (b"one",),
    ]
    assert file_set.read(only=file_names_df.limit(0)).isEmpty()


@pytest.mark.parametrize("name", ["vectors", "listing"])
def test_missing_input_error_includes_input_name(spark, awkward_tables, tmp_path, name):
    with pytest.raises(MissingInputError, match=f"'{name}' is missing"):
        vectors.load_listed_vectors(
            spark, Inputs(awkward_tables, **{name: str(tmp_path / "nowhere")})
        )
