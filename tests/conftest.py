from __future__ import annotations

import os
from pathlib import Path

import pytest
from agelens.session import build_session
from agelens.workspace import ScratchTable
from tests.comparison import LARGE_DATA_SETTINGS
from tests.tables import make_holdout, learnable_tables, edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        # Allow one retry per task so that tests can simulate a task failure.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        # Update task metrics immediately so that tests can read them.
        "spark.ui.liveUpdate.period": "0",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    with build_session(local_cores=8, settings=settings) as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a session setting for the duration of one test."""
    original_settings = {}

    def set_conf(name: str, value) -> None:
        original_settings.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    for name, value in LARGE_DATA_SETTINGS.items():
        configure(name, value)


@pytest.fixture
def written_tables(monkeypatch) -> list:
    """Record the DataFrames written to scratch space during the test, in write order."""
    written_dfs = []
    original_init = ScratchTable.__init__

    def record_and_write(scratch_table, df, *args):
        written_dfs.append(df)
        original_init(scratch_table, df, *args)

    monkeypatch.setattr(ScratchTable, "__init__", record_and_write)
    return written_dfs


@pytest.fixture
def shuffled_bytes(spark):
    """Return a function that runs a job and measures its shuffle write size in bytes."""
    jvm_context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorList(True).head().totalShuffleWrite()

    def measure(job) -> int:
        bytes_before = get_total_shuffle_bytes()
        job()
        return get_total_shuffle_bytes() - bytes_before

    return measure


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a generated dataset with about 2,000 users."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder with the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **edge_case_tables())


@pytest.fixture(scope="session")
def holdout(tmp_path_factory):
    full_data_dir = write_tables(
        tmp_path_factory.mktemp("learnable"), **learnable_tables()
    )
    return make_holdout(full_data_dir, tmp_path_factory.mktemp("holdout"))
