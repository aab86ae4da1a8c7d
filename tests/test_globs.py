"""Tests for glob expansion on executors and its parity with Spark's built-in reader."""

import os
from pathlib import Path

import pyarrow as pa
import pytest

from tests.support import awkward
from tests.support.compare import collect_sorted_rows
from tests.support.outputs import write_files
from tests.support.tables import timestamp_at_day
from tomekin.errors import MissingInputError
from tomekin.plans import acquisition
from tomekin.plans.run import Inputs
from tomekin.sources import file_sets, storage, text_files, versions
from tomekin.sources.file_sets import FileSet
from tomekin.sources.globs import Glob
from tomekin.sources.task_files import FileSystemCache
from tomekin.streaming import jobs

FILE_PATHS = "1.txt 12.txt 1xtxt a*b a,b ab é.md _marker a/2.txt a/.2.crc a/b/3.txt a/b/c/4.txt b/5.md b/b/6.txt".split()
PATTERNS = r"* *.txt ?.* [a-b]/* [!a]/* [^1]*.md */b */b/ *.{txt,md} {a/b,b}/* {1{,2},é}.* a\*b a,? 1.txt a".split()


@pytest.fixture(scope="module")
def tree(tmp_path_factory) -> str:
    return write_files(
        tmp_path_factory.mktemp("tree"), {name: name for name in FILE_PATHS}
    )


@pytest.fixture(autouse=True)
def no_names_on_the_driver(monkeypatch):
    monkeypatch.delattr(storage, "files_of_scan")


@pytest.mark.parametrize(
    "uri, root",
    [
        ("s3a://library/mirror/1*/x", "s3a://library/mirror/"),
        ("hdfs://[::1]:8020/{a,b}", "hdfs://[::1]:8020/"),
        ("file:/*", "file:/"),
        ("file:/texts/1.txt", "file:/texts/1.txt"),
    ],
)
def test_glob_root_ends_before_first_wildcard(uri, root):
    assert Glob.parse(uri).root == root


@pytest.mark.parametrize("pattern", PATTERNS)
def test_distributed_listing_matches_spark_reader(spark, tree, monkeypatch, pattern):
    monkeypatch.setattr(file_sets, "FOLDERS_PER_TASK", 1)
    expected_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(f"{tree}/{pattern}")
    )
    listing_df = FileSet(spark, [f"{tree}/{pattern}"], recursive=True).listing
    assert (
        collect_sorted_rows(listing_df.select("path", "length"))
        == collect_sorted_rows(expected_df.select("path", "length"))
        != []
    )


def test_matched_directory_yields_direct_children_without_duplicates(spark, tree):
    texts_df = text_files.read_text_files(spark, f"{tree}/{{a,a/*.txt,1.*,?.txt,_m*}}")
    assert collect_sorted_rows(texts_df.select("text")) == [
        ("1.txt",),
        ("_marker",),
        ("a/2.txt",),
    ]


def test_existing_path_is_not_treated_as_glob(spark, tmp_path):
    root = write_files(tmp_path, {"a[1]/x": "meant", "a1/x": "matched"})
    assert collect_sorted_rows(
        text_files.read_file_tree(spark, f"{root}/a[1]").drop("modified_at")
    ) == [("x", "meant")]


def test_listing_prunes_non_matching_directories(tree, monkeypatch):
    listed_folders = []
    original_entries = FileSystemCache.entries
    monkeypatch.setattr(
        FileSystemCache,
        "entries",
        lambda fs_cache, folder: listed_folders.append(folder)
        or original_entries(fs_cache, folder),
    )
    glob = Glob.parse(f"file:{tree}/[!b]/b/*.txt")
    list(
        file_sets._list_file_batches(
            [pa.record_batch({"path": [glob.root], "routes": [glob.routes]})],
            True,
            100,
            100,
        )
    )
    assert [folder.removeprefix(glob.root) for folder in listed_folders] == [
        "",
        "a",
        "a/b",
    ]


def test_matched_empty_file_keeps_mtime_and_relative_path(spark, tmp_path):
    root = write_files(tmp_path, {"1/15/15.txt": "", "2/25/25.txt": "other"})
    os.utime(Path(root, "1/15/15.txt"), (0, timestamp_at_day(3).timestamp()))
    assert collect_sorted_rows(text_files.read_file_tree(spark, f"{root}/[0-1]")) == [
        ("1/15/15.txt", "", timestamp_at_day(3))
    ]


def test_stream_matches_batch_for_mirror_glob(spark, awkward_tables, tmp_path, output):
    def ingest_and_compare(files: dict[str, str]) -> list[tuple]:
        inputs = Inputs(
            awkward_tables, mirror=write_files(tmp_path / "mirror", files) + "/[01]"
        )
        stream_rows = collect_sorted_rows(
            jobs.stream_clean_texts(spark, inputs, output)
        )
        assert stream_rows == collect_sorted_rows(
            acquisition.fetch_clean_texts(spark, inputs)
        )
        return [(book_id, text) for book_id, _, text in stream_rows]

    mirror_path = awkward.mirror_path
    assert ingest_and_compare(
        {mirror_path(7, "-8.txt"): "filled", mirror_path(21): "elsewhere"}
    ) == [(7, "filled")]
    assert ingest_and_compare({mirror_path(7): "", mirror_path(12): "twelve"}) == [
        (7, ""),
        (12, "twelve"),
    ]


def test_rejects_unmatched_or_unsupported_globs(spark, awkward_tables, tree, tmp_path):
    with pytest.raises(MissingInputError, match="There is nothing"):
        versions.current(spark, f"{tree}/*/*.json")
    with pytest.raises(ValueError, match="is a pattern"):
        jobs.stream_word_counts(
            spark, Inputs(awkward_tables, texts=f"{tree}/*.txt"), notices=tree
        )
    versions.VersionedFolder(spark, f"{tmp_path}/monday/labels").publish(lambda _: None)
    with pytest.raises(ValueError, match="without a pattern"):
        versions.current(spark, f"{tmp_path}/*/labels")
