"""Tests for versioned folders, keyed table upserts, scratch tables and resumable stages."""

import random
import threading
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.support.compare import assert_rows
from tests.support.outputs import write_files
from tomekin.errors import MissingInputError
from tomekin.sources import keyed, scratch, storage, versions


def test_readers_never_see_partially_written_version(spark, output):
    def publish_version(content: str, fail: bool = False) -> None:
        def write_data(location: str) -> None:
            write_files(Path(location), {"part-0": content})
            if fail:
                raise OSError("disk full")

        versions.VersionedFolder(spark, output).publish(write_data)

    with pytest.raises(OSError):
        publish_version("half", fail=True)
    with pytest.raises(MissingInputError, match="has finished yet"):
        versions.current(spark, output)
    publish_version("old")
    with pytest.raises(OSError):
        publish_version("half", fail=True)
    assert Path(versions.current(spark, output), "part-0").read_text() == "old"
    publish_version("new")
    assert Path(versions.current(spark, output), "part-0").read_text() == "new"


def test_upserts_keep_latest_value_across_merges_and_compactions(
    spark, output, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_CHANGE_SETS", 3)
    schema = "key bigint, value bigint"
    rng = random.Random(0)
    expected = {}
    table = keyed.KeyedTable(spark, output, schema, ["key"])
    assert table.is_new() and table.read().isEmpty()
    for batch_size in (3000, 5, 0, 5, 5, 4000, 5):
        rows = {
            key: rng.getrandbits(60)
            for key in rng.sample(range(max(8, batch_size)), batch_size)
        }
        table.upsert(spark.createDataFrame(list(rows.items()), schema))
        expected |= rows
        assert_rows(table.read(), expected.items())
    tags = [
        version.tag for version in versions.VersionedFolder(spark, output).versions()
    ]
    assert "merged-changes" in tags and tags.count("") == 2


@pytest.mark.parametrize("most_keys", [500, 2])
def test_read_filters_by_key_and_excludes_deleted_rows(
    spark, output, monkeypatch, capsys, most_keys
):
    monkeypatch.setattr(keyed, "MAX_FILTER_KEYS", most_keys)
    table = keyed.KeyedTable(spark, output, "key bigint, value bigint", ["key"])
    table.upsert(spark.range(100).selectExpr("id as key", "0L as value"))
    monkeypatch.delattr(storage, "children")
    table.upsert(
        spark.range(5).selectExpr(
            "id as key", "1L as value", f"id = 3 as {keyed.DELETED}"
        )
    )
    filtered_df = table.read(only=spark.range(3, 15).toDF("key"))
    filtered_df.explain("formatted")
    assert ("PushedFilters: [Or(In(key" in capsys.readouterr().out) == (most_keys > 12)
    assert_rows(filtered_df, [(4, 1), *((key, 0) for key in range(5, 15))])


def test_scratch_tables_use_checkpoint_dir_and_report_metrics(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(scratch.CHECKPOINT_SETTING, str(tmp_path))
    table = scratch.measure(session.range(10), largest=F.max("id"))
    assert (table.rows, table.figures) == (10, {"largest": 9}) and table.bytes > 0
    assert all(str(tmp_path) in file for file in table.frame.inputFiles())


def test_metrics_are_computed_from_table_on_observation_timeout(spark, monkeypatch):
    blocking_event = threading.Event()
    monkeypatch.setattr(Observation, "get", property(lambda _: blocking_event.wait()))
    monkeypatch.setattr(scratch, "OBSERVATION_SECONDS", 0.1)
    table = scratch.measure(spark.range(10), largest=F.max("id"))
    assert (table.rows, table.figures) == (10, {"largest": 9})


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=scratch.CHECKPOINT_SETTING):
        scratch.new_scratch_folder(
            SimpleNamespace(sparkContext=spark_context, conf={}), "table"
        )


def test_cleanup_deletes_only_scratch_tables_created_in_scope(spark):
    def exists_on_disk(df) -> bool:
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    outer_df = scratch.materialize(spark.range(3))
    with scratch.discarded_afterwards(spark):
        scoped_df = scratch.materialize(spark.range(3))
        assert exists_on_disk(scoped_df)
    assert (
        exists_on_disk(outer_df)
        and exists_on_disk(scratch.materialize(spark.range(3)))
        and not exists_on_disk(scoped_df)
    )
