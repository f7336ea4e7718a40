"""Fault injection helpers that simulate disk failures and process crashes during writes and batches."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from pitwall.files import Location
from pitwall.streaming.job import StreamJob

INJECTED_FAILURE_MESSAGE = "made-up failure"


@contextmanager
def failing_write(number: int = 1, table: str = "") -> Iterator[None]:
    """Fail the ``number``-th write to tables whose path contains ``table``, just before it is committed."""
    original_rename = Location.rename_child
    write_counter = itertools.count(1)

    def rename_or_fail(location: Location, old_name: str, new_name: str) -> None:
        if table in location.uri and next(write_counter) == number:
            raise OSError(INJECTED_FAILURE_MESSAGE)
        original_rename(location, old_name, new_name)

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(Location, "rename_child", rename_or_fail)
        yield


def inject_failure_before_commit(job: StreamJob) -> StreamJob:
    """Patch the job to fail after completing its next batch's writes, but before Spark commits the batch."""
    original_process = job.process

    def process_then_fail(batch_df, token):
        original_process(batch_df, token)
        raise OSError(INJECTED_FAILURE_MESSAGE)

    job.process = process_then_fail
    return job
