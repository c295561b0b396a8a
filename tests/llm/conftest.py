import re
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def small_dir(sample_dir) -> str:
    """Return the path to a generated dataset with 200 documents."""
    return str(Path(sample_dir).parent / "sf0.001")


@pytest.fixture
def assert_native(written_tables):
    """Assert that the final and intermediate plans have no Python UDFs, Cartesian products or nested loop joins."""

    def check_plans(result_df) -> None:
        for df in (*written_tables, result_df):
            plan = df._jdf.queryExecution().executedPlan().toString()
            assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)

    return check_plans
