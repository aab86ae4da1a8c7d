"""Compare each job that has an exact result with its reference SQL or a brute-force Python implementation."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import plain_catalog, plain_learning
from tests.support.compare import assert_matches_sql, assert_rows
from tomekin.cli import discover_jobs

JOBS = discover_jobs()


def check(spark, name: str, folder: str) -> None:
    job = JOBS[name]
    if reference_impl := getattr(plain_catalog, name, None) or getattr(
        plain_learning, name, None
    ):
        assert_rows(job(spark, folder), reference_impl(folder))
    else:
        sql_module = importlib.import_module(f"{job.__module__}_sql")
        assert_matches_sql(
            job(spark, folder), folder, getattr(sql_module, name.upper())
        )


@pytest.fixture(scope="class")
def checks(request, spark):
    """Run the selected checks of a test class concurrently, since query planning dominates on small inputs."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.cls is request.cls
    ]
    cases = [(params["name"], params["tables"]) for params in selected_params]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, tables): pool.submit(check, spark, name, request.getfixturevalue(tables))
        for name, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name",
    [
        "catalog_refresh_merge",
        "fold_subsets",
        "subject_vector_fit",
        "vote_k_sweep",
    ],
)
@pytest.mark.usefixtures("tiny_broadcasts", "tiny_blocks")
def test_large_input_plans_match_reference(spark, name, awkward_tables):
    check(spark, name, awkward_tables)
