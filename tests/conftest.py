"""Shared fixtures for the Spark session and test datasets."""

import os
from functools import cache
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.lab import LabDataset
from tests.support.made_up import DATASET_BUILDERS

DEFAULT_DATASETS = ("awkward",)
ZERO_VARIANCE_DATASETS = ("all_equal", "one_row", "no_rows")


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help=f"test the queries on this folder under TEST_DATA_DIR, or on one of {list(DATASET_BUILDERS)}",
    )


def pytest_generate_tests(metafunc):
    if "lab" in metafunc.fixturenames:
        extra_datasets = [
            name
            for mark in metafunc.definition.iter_markers("also_on")
            for name in mark.args
        ]
        datasets = metafunc.config.getoption("tables", None) or [
            *DEFAULT_DATASETS,
            *extra_datasets,
        ]
        if metafunc.definition.get_closest_marker("needs_spread"):
            datasets = [name for name in datasets if name not in ZERO_VARIANCE_DATASETS]
        metafunc.parametrize("lab", datasets, indirect=True)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def nothing_stays_cached(spark):
    yield
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


@pytest.fixture(scope="session")
def open_lab(tmp_path_factory):
    @cache
    def load_dataset(name: str) -> LabDataset:
        if name not in DATASET_BUILDERS:
            return LabDataset(Path(os.environ["TEST_DATA_DIR"]) / name)
        dataset_dir = tmp_path_factory.mktemp(name)
        DATASET_BUILDERS[name](dataset_dir)
        return LabDataset(dataset_dir)

    return load_dataset


@pytest.fixture
def lab(request, open_lab) -> LabDataset:
    """Return the dataset for the current test parameter."""
    return open_lab(request.param)


@pytest.fixture
def awkward(open_lab) -> LabDataset:
    """Return the small edge-case dataset."""
    return open_lab("awkward")
