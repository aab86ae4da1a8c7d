"""Tests for ingesting catalog and mirror files into the text store: outputs, quarantine and resumed runs."""

import random
from pathlib import Path

import pytest

from tests.support import awkward, plain_catalog
from tests.support.compare import assert_rows, collect_sorted_rows
from tests.support.outputs import read_output_rows, write_files
from tests.support.tables import timestamp_at_day, read_rows
from tomekin.errors import MissingInputError
from tomekin.plans import acquisition
from tomekin.plans.run import Inputs


def test_missing_input_fails_before_writing_output(
    spark, awkward_tables, output, tmp_path
):
    with pytest.raises(MissingInputError, match="'mirror' is missing"):
        acquisition.acquire_corpus(
            spark, Inputs(awkward_tables, mirror=str(tmp_path / "nowhere")), output
        )
    assert not Path(output).exists()


def test_reads_catalog_and_mirror_from_directory_trees(spark, awkward_tables, tmp_path):
    def write_file_tree(table: str) -> str:
        files = {
            path: content
            for path, content, _ in read_rows(awkward_tables, table)
            if content is not None
        }
        return write_files(tmp_path / f"{table} on disk", files)

    inputs = Inputs(
        awkward_tables,
        rdf=write_file_tree("rdf_files"),
        mirror=write_file_tree("mirror_files"),
    )
    assert_rows(
        acquisition.acquire_corpus(spark, inputs),
        plain_catalog.acquire_corpus(awkward_tables),
    )


@pytest.mark.parametrize("header", ["", "book,title\n"])
def test_reads_requested_ids_from_csv(spark, awkward_tables, output, tmp_path, header):
    ids_dir = write_files(
        tmp_path / "ids",
        {"ids.csv": header + '1,"Two\n5,lines"\n 7 ,x\n1\n0,x\n-2,x\n2.5\n99,x\n'},
    )
    texts_df = acquisition.fetch_clean_texts(
        spark, awkward_tables, output, ids_csv=ids_dir
    )
    assert [row[0] for row in collect_sorted_rows(texts_df)] == [1, 7]
    assert {row[0] for row in read_output_rows(output, "quarantine/wanted_ids")} - {
        "book"
    } == {"0", "-2", "2.5"}
    assert read_output_rows(output, "reports/books_without_file") == [(99,)]


def test_rerun_with_empty_mirror_returns_null_texts(
    spark, awkward_tables, empty_tables, output
):
    acquisition.acquire_corpus(spark, awkward_tables, output)
    empty_mirror_inputs = Inputs(
        awkward_tables, mirror=f"{empty_tables}/mirror_files.parquet"
    )
    expected = [
        (*row[:4], None, None) for row in plain_catalog.acquire_corpus(awkward_tables)
    ]
    assert_rows(
        acquisition.acquire_corpus(spark, empty_mirror_inputs, output), expected
    )


def test_strips_whitespace_and_trailing_slashes_from_mirror_root(spark, make_tables):
    tables = make_tables(catalog_rows=[("http://books.example/ebooks/19", *[None] * 5)])
    uris = collect_sorted_rows(
        acquisition.mirror_candidate_uris(
            spark, tables, root=" ftp://m.example/a// \n"
        ).select("uri")
    )
    assert uris == [
        (f"ftp://m.example/a/1/19/19{suffix}",)
        for suffix in ("-0.txt", "-8.txt", ".txt")
    ]


def test_upserts_replace_only_older_texts(spark, awkward_tables, make_tables, output):
    initial_rows = collect_sorted_rows(
        acquisition.text_store_upsert(spark, awkward_tables, output)
    )
    assert {row[3] for row in initial_rows} == {"inserted", "updated", "kept"}
    assert_rows(
        acquisition.text_store_upsert(spark, awkward_tables, output),
        [(*row[:3], "kept") for row in initial_rows],
    )

    newer_tables = make_tables(
        mirror_files=[(awkward.mirror_path(777), "revised", timestamp_at_day(300))]
    )
    changed_df = acquisition.text_store_upsert(spark, newer_tables, output).where(
        "action != 'kept'"
    )
    assert collect_sorted_rows(changed_df) == [
        (777, "revised", timestamp_at_day(300), "updated")
    ]
