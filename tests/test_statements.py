"""Test that every job with a reference SQL query returns exactly the same rows as that query.

Each job runs on the sample data, on edge-case data with large-data Spark settings, and on a single labelled user.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from agelens.cli import JOBS
from agelens.sources.schemas import TABLES
from agelens.statements import has_statement
from tests.comparison import LARGE_DATA_SETTINGS, assert_same_rows, run_reference_query
from tests.tables import write_tables


@pytest.fixture(scope="module")
def lone_user_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("lone"),
        **dict.fromkeys(TABLES, ()) | {"age_train": [(1, 4)]}
    )


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "lone_user_dir"])
def runs(spark, request):
    """Map each selected job to a future of its (actual, expected) rows.

    Jobs run concurrently because a single small job leaves most cores idle.
    """
    data_dir = request.getfixturevalue(request.param)
    session = spark.newSession()
    if request.param == "odd_dir":
        for name, value in LARGE_DATA_SETTINGS.items():
            session.conf.set(name, value)

    def run_job_and_reference(job):
        return JOBS[job](session, data_dir).toArrow(), run_reference_query(
            data_dir, job
        )

    selected = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            case["job"]: pool.submit(run_job_and_reference, case["job"])
            for case in selected
            if case["runs"] == request.param
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", [job for job in JOBS if has_statement(job)])
def test_job_matches_reference_query(runs, job):
    assert_same_rows(*runs[job].result())
