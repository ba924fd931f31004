"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from ebbline.session import build_session
from ebbline.sources import upserts
from ebbline.sources.batches import BatchTable
from tests import odd_tables
from tests.support import count_shuffled_rows


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn1g",
            "spark.ui.showConsoleProgress": "false",
            # Keep small inputs spread across multiple partitions, as large inputs would be.
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            # Results must not depend on the session time zone, so test with one that observes DST.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(sample_root) -> str:
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir(sample_root) -> str:
    return str(sample_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Return a directory of multi-file tables with edge-case values, ties and skewed keys."""
    return odd_tables.write_tables(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_tables(), files=3
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return odd_tables.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def make_tables(tmp_path):
    """Factory that writes the given tables, leaves the rest empty and returns their directory."""
    return lambda **tables: odd_tables.write_tables(tmp_path / "tables", tables)


@pytest.fixture
def shuffled_per_write(monkeypatch) -> list[int]:
    """Record the number of rows shuffled by the query plan of each batch the test commits."""
    original_commit = BatchTable.commit
    shuffled_row_counts = []

    def count_and_commit(table, df, *args):
        shuffled_row_counts.append(count_shuffled_rows(df))
        original_commit(table, df, *args)

    monkeypatch.setattr(BatchTable, "commit", count_and_commit)
    return shuffled_row_counts


@pytest.fixture
def by_bucket(monkeypatch) -> None:
    """Force the per-bucket merge used for large upserts, even when only a few keys change."""
    monkeypatch.setattr(upserts, "MAX_BUCKETED_BROADCAST_BYTES", 0)
