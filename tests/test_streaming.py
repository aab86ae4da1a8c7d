"""Tests that streaming jobs produce the same table regardless of arrival order, batching and restarts."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.support import awkward, plain_catalog
from tests.support.compare import assert_rows, collect_sorted_rows
from tests.support.outputs import list_committed_versions, read_output_rows, write_files
from tests.support.tables import as_tuples, read_rows, run_sql, write_rows
from tomekin.plans import acquisition, stored_sql
from tomekin.plans.run import INPUT_TABLES, Inputs
from tomekin.sources.file_sets import FileSet
from tomekin.sources.keyed import KeyedTable
from tomekin.streaming import jobs, jobs_sql
from tomekin.streaming.feeds import Pace


def make_sql_reference(statement: str):
    return lambda tables_dir: as_tuples(run_sql(tables_dir, statement))


@pytest.mark.parametrize(
    ("job", "source", "expected"),
    [
        (jobs.stream_clean_texts, "mirror", plain_catalog.stream_clean_texts),
        (jobs.stream_catalog_upsert, "rdf", plain_catalog.stream_catalog_upsert),
        (
            jobs.stream_word_counts,
            "texts",
            make_sql_reference(jobs_sql.STREAM_WORD_COUNTS),
        ),
        (
            jobs.stream_predict_subjects,
            "texts",
            make_sql_reference(jobs_sql.STREAM_PREDICT_SUBJECTS),
        ),
        (
            jobs.stream_nearest_books,
            "similarities",
            make_sql_reference(stored_sql.STORED_NEAREST_BOOKS),
        ),
    ],
    ids=["clean texts", "catalog", "word counts", "predictions", "nearest books"],
)
def test_handles_out_of_order_late_and_replayed_batches(
    spark, awkward_tables, tmp_path, output, job, source, expected
):
    table = INPUT_TABLES[source]
    input_dir = tmp_path / "inbox"
    rows = read_rows(awkward_tables, table)
    random.Random(0).shuffle(rows)

    def write_batch(batch_id: int) -> None:
        """Write one input file with a modification time a year earlier than the previous file's."""
        write_rows(input_dir / f"{batch_id}.parquet", table, rows[batch_id::3])
        os.utime(
            input_dir / f"{batch_id}.parquet",
            (0, 1_700_000_000 - batch_id * 31_536_000),
        )

    def run_job():
        if job is jobs.stream_predict_subjects:
            return job(
                spark,
                awkward_tables,
                output,
                arrivals=str(input_dir),
                pace=Pace(files_per_batch=1),
            )
        return job(
            spark,
            Inputs(awkward_tables, **{source: str(input_dir)}),
            output,
            pace=Pace(files_per_batch=1),
        )

    def upsert_and_fail(self, changes, original_upsert=KeyedTable.upsert):
        result = original_upsert(self, changes)
        if "problem" not in changes.columns:
            raise RuntimeError("stopped after the write and before the checkpoint")
        return result

    write_batch(0)
    run_job()
    write_batch(1)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped after the write"
    ):
        patch.setattr(KeyedTable, "upsert", upsert_and_fail)
        run_job()
    write_batch(2)
    assert_rows(run_job(), expected(awkward_tables))


def test_raw_mirror_files_are_cleaned_incrementally(
    spark, awkward_tables, tmp_path, output
):
    def ingest(files: dict[str, str]) -> list[tuple]:
        inputs = Inputs(awkward_tables, mirror=write_files(tmp_path / "mirror", files))
        return collect_sorted_rows(jobs.stream_clean_texts(spark, inputs, output))

    fallback_path = awkward.mirror_path(15, "-8.txt")
    preferred_path = awkward.mirror_path(15)
    assert ingest({fallback_path: "head\n*** OPENS\nsecond", "README": "stray"}) == [
        (15, fallback_path, "second")
    ]
    assert read_output_rows(output, "quarantine/mirror_files") == [
        ("README", "not the path of a book")
    ]
    assert (
        ingest({preferred_path: "first"})
        == ingest({awkward.mirror_path(15, "-0.txt"): "third"})
        == [(15, preferred_path, "first")]
    )

    versions_before = list_committed_versions(output, "texts")
    ingest({})
    assert list_committed_versions(output, "texts") == versions_before


def test_stream_matches_batch_on_empty_files_and_checkpoint_omits_file_names(
    spark, awkward_tables, tmp_path, output
):
    files = {
        awkward.mirror_path(7): "",
        awkward.mirror_path(7, "-8.txt"): "filled",
        awkward.mirror_path(12): "twelve",
    }
    inputs = Inputs(awkward_tables, mirror=write_files(tmp_path / "mirror", files))
    stream_rows = collect_sorted_rows(
        jobs.stream_clean_texts(spark, inputs, output, pace=Pace(files_per_batch=2))
    )
    assert stream_rows == collect_sorted_rows(
        acquisition.fetch_clean_texts(spark, inputs)
    )
    assert stream_rows[0] == (7, awkward.mirror_path(7), "")
    source_logs = [
        file.read_text()
        for file in Path(output, "checkpoints/texts/sources/0").glob("[0-9]*")
    ]
    assert len(source_logs) >= 2 and not any(
        ".txt" in batch_log for batch_log in source_logs
    )


def test_file_notifications_skip_listing_and_are_deduplicated(
    spark, awkward_tables, tmp_path, output, monkeypatch
):
    monkeypatch.delattr(FileSet, "listing")

    def ingest(files: dict[str, str], notifications: dict[str, str]) -> list[tuple]:
        inputs = Inputs(awkward_tables, texts=write_files(tmp_path / "texts", files))
        counts_df = jobs.stream_word_counts(
            spark,
            inputs,
            output,
            notices=write_files(tmp_path / "notices", notifications),
        )
        return [row[:3] for row in collect_sorted_rows(counts_df)]

    files = {"1.txt": "sea sea sea", "9.txt": "sea, still being copied"}
    assert ingest(files, {"monday": "1.txt\n 1.txt\n\n2.txt\n../texts/9.txt\n"}) == [
        ("sea", 3, 1)
    ]
    assert_rows(
        read_output_rows(output, "reports/undelivered_texts"),
        [("2.txt",), ("../texts/9.txt",)],
    )
    assert ingest({"2.txt": "sea"}, {"tuesday": "1.txt\n"}) == [("sea", 4, 2)]


def test_falls_back_to_spark_file_source_when_tasks_cannot_access_files(
    spark, awkward_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(FileSet, "is_in_reach", False)
    inputs = Inputs(
        awkward_tables, mirror=write_files(tmp_path, {awkward.mirror_path(15): "text"})
    )
    assert collect_sorted_rows(jobs.stream_clean_texts(spark, inputs)) == [
        (15, awkward.mirror_path(15), "text")
    ]


def test_processing_time_trigger_runs_until_stopped(
    spark, awkward_tables, tmp_path, output
):
    files = {"1.txt": "sea sea", "1.bak": "sea", "notes.txt": "sea"}
    inputs = Inputs(awkward_tables, texts=write_files(tmp_path / "texts", files))

    def wait_for_commits(count: int) -> None:
        deadline = time.monotonic() + 120
        while len(list_committed_versions(output, "word_counts")) < count:
            assert not future.done() and time.monotonic() < deadline
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            jobs.stream_word_counts, spark, inputs, output, pace=Pace(every_seconds=1)
        )
        try:
            wait_for_commits(1)
            write_files(tmp_path, {"2.txt": "the sea"})
            (tmp_path / "2.txt").rename(tmp_path / "texts" / "2.txt")
            wait_for_commits(2)
            for query in spark.streams.active:
                query.processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert [row[:3] for row in collect_sorted_rows(future.result())] == [("sea", 3, 2)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/quarantine/stray_texts")
    ) == [("1.bak",), ("notes.txt",)]


def test_upsert_table_is_rejected_as_streaming_source(spark, awkward_tables, output):
    jobs.stream_clean_texts(spark, awkward_tables, output)
    with pytest.raises(ValueError, match="versions"):
        jobs.stream_word_counts(spark, Inputs(awkward_tables, texts=f"{output}/texts"))
