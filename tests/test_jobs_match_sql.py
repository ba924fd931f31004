"""Tests that each job with reference SQL matches it on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.support import assert_matches_sql

MODULES = [
    "plans.ingestion",
    "plans.cleaning",
    "plans.browsing",
    "plans.profiling",
    "plans.segmentation",
    "plans.monitoring",
    "plans.lifecycle",
    "plans.features",
    "plans.deployed",
    "streaming.loading",
    "streaming.current",
    "streaming.monitors",
]


def jobs_with_sql():
    """Yield each job with the same-named SQL constant from its sibling ``_sql`` module."""
    for module_name in MODULES:
        job_module = import_module(f"ebbline.{module_name}")
        for name, sql in vars(import_module(f"ebbline.{module_name}_sql")).items():
            job = getattr(job_module, name.lower(), None)
            if (
                name.isupper()
                and getattr(job, "__module__", None) == job_module.__name__
            ):
                yield job, sql


@pytest.fixture(
    scope="module", params=list(jobs_with_sql()), ids=lambda case: case[0].__name__
)
def comparisons(request, spark, small_dir, odd_dir, empty_dir):
    """Compare one job with its reference SQL and return a future per dataset.

    The comparisons run concurrently because they spend most of their time waiting.
    """
    job, sql = request.param

    def compare(data_dir: str) -> None:
        assert_matches_sql(job(spark.newSession(), data_dir), sql, data_dir)

    data_dirs = {"sample": small_dir, "odd": odd_dir, "empty": empty_dir}
    with ThreadPoolExecutor() as pool:
        return {
            dataset: pool.submit(compare, data_dir)
            for dataset, data_dir in data_dirs.items()
        }


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_job_matches_reference_sql(comparisons, tables):
    comparisons[tables].result()
