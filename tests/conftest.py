"""Shared fixtures: a local Spark session and the sample data directories."""

import os
from pathlib import Path

import pytest

from panelcast.session import build_session
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Root directory of the sf0.001, sf0.01 and sf0.1 datasets."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def chain_dir(data_root) -> str:
    """Dataset for a small retail chain with realistic data quality issues."""
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Dataset with a few rows per table, mostly edge cases."""
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), **samples.edge_case_tables()
    )


@pytest.fixture(scope="session")
def planted_dir(tmp_path_factory) -> str:
    """Synthetic dataset whose sales follow a known formula."""
    return samples.write_tables(
        tmp_path_factory.mktemp("planted"), **samples.synthetic_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Dataset in which every table is empty."""
    return samples.write_tables(tmp_path_factory.mktemp("empty"))
