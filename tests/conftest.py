"""Shared fixtures. ``TEST_DATA_DIR`` points to the directory containing the sample datasets."""

import os
from pathlib import Path

import pytest

from gridcast.ml import blocks
from gridcast.session import build_session
from tests.awkward import write_edge_case_tables
from tests.helpers import InProcessBlocks


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.ui.showConsoleProgress": "false",
        # Non-default settings expose code that implicitly relies on the defaults.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def quick_passes(monkeypatch):
    """Aggregate blocks in-process for full-size fits. Other tests verify parity with Spark."""
    monkeypatch.setattr(blocks, "Blocks", lambda rdd: InProcessBlocks(rdd.collect()))


def get_dataset_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return get_dataset_path("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_dataset_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return get_dataset_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(sample_dir, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(Path(sample_dir), data_dir)
    return str(data_dir)
