"""Shared fixtures for the Spark session and test datasets."""

import os
from contextlib import chdir
from pathlib import Path

import pytest

from tests.support import awkward
from tests.support.tables import write_tables
from tomekin.operators import copies, joins, tiles
from tomekin.session import build_session


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session with partition coalescing disabled, so that even small tables span several tasks.

    Spark starts in a temporary directory so that, as on a cluster, workers cannot import the package from the
    working directory.
    """
    spark_conf = {
        "spark.master": "local[3]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    with chdir(tmp_path_factory.mktemp("spark")):
        session = build_session(spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """Return the path to the smallest sample dataset."""
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_tables() -> str:
    """Return the path to a sample dataset of 200 texts."""
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    """Write the edge-case dataset and return its path."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    """Write a dataset of empty tables and return its path."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def make_tables(tmp_path_factory):
    """Return a factory that writes rows, keyed by table name, to a new dataset directory."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("tables"), **tables)


@pytest.fixture
def output(tmp_path) -> str:
    """Return the path to an output directory that does not exist yet."""
    return str(tmp_path / "output")


@pytest.fixture
def tiny_broadcasts(monkeypatch):
    """Lower the join thresholds so that all but the smallest lookup tables use the large-table join strategy."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 5)
    monkeypatch.setattr(joins, "HOT_KEY_RARITIES", (20,))


@pytest.fixture
def tiny_blocks(monkeypatch):
    """Lower the limits so that a few dozen books span several multi-part blocks on disk and trigger copy detection."""
    monkeypatch.setattr(copies, "LOOK_ABOVE", 0)
    monkeypatch.setattr(tiles, "SHUFFLED_COPIES", 2)
    for name, n_books in {
        "BLOCK_BOOKS": 20,
        "PART_BOOKS": 8,
        "SMALL_BLOCK_BOOKS": 6,
    }.items():
        monkeypatch.setattr(tiles, name, n_books)
