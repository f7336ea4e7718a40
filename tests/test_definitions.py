"""Tests that every job expressible in SQL matches its reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from pitwall.catalog import JOBS
from pitwall.definitions import list_query_names
from tests.comparing import PARTIAL_REFERENCE_JOBS

JOBS_WITH_REFERENCE_SQL = [
    name
    for name in JOBS
    if name in list_query_names() or name in PARTIAL_REFERENCE_JOBS
]
BATCH_JOBS = [
    name
    for name, job in JOBS.items()
    if not job.__module__.startswith("pitwall.streaming")
]


def job_futures(request, spark, data_dir):
    """Yield futures for the selected tests' jobs. They run concurrently, as one small job leaves most cores idle."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(lambda job: job(spark, data_dir).toArrow(), JOBS[name])
        for name in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def on_sample_data(request, spark, sample_data):
    yield from job_futures(request, spark, sample_data)


@pytest.fixture(scope="module")
def on_awkward_data(request, crowded_spark, awkward_data):
    yield from job_futures(request, crowded_spark, awkward_data)


@pytest.fixture(scope="module")
def on_empty_data(request, spark, empty_data):
    yield from job_futures(request, spark, empty_data)


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_no_rows(on_empty_data, name):
    assert len(on_empty_data[name].result()) == 0
