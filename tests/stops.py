"""Fault injection for simulating a job crash at a specific write."""

from contextlib import contextmanager

import pytest

from agelens.stores.batch_table import BatchTable


@contextmanager
def stopped_at(folder_ending: str, batch_no: int, after_saving: bool = False):
    """Inject a failure when the table matching `folder_ending` saves `batch_no`, and assert that the block raises."""
    original_save = BatchTable._save

    def save_with_failure(table, df, live, kind, batch_number, name):
        should_fail = table._folder.endswith(folder_ending) and batch_number == batch_no
        if after_saving or not should_fail:
            original_save(table, df, live, kind, batch_number, name)
        if should_fail:
            raise RuntimeError("Stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="Stopped on purpose"
    ):
        patch.setattr(BatchTable, "_save", save_with_failure)
        yield
