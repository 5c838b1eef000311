"""Fault injection helpers that fail a job between writing data and committing it."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from unittest import mock

import pytest

from reelfit.sources.store import TableVersion

FAULT_MESSAGE = "stopped by the test"


def fail_before_append_commit(table_dir: Path) -> AbstractContextManager:
    """Inject a failure just before an append to this table's existing data commits, and expect the block to raise."""
    return _inject_commit_failure(
        lambda version: version.table.path == str(table_dir) and len(version.parts) > 1
    )


def fail_before_commit(table_dir: Path, number: int) -> AbstractContextManager:
    """Inject a failure just before version ``number`` of this table commits, and expect the block to raise."""
    return _inject_commit_failure(
        lambda version: version.table.path == str(table_dir)
        and version.number == number
    )


@contextmanager
def _inject_commit_failure(is_fatal: Callable[[TableVersion], bool]) -> Iterator[None]:
    original_commit = TableVersion.commit

    def commit_or_fail(version: TableVersion, **metadata) -> TableVersion:
        if is_fatal(version):
            raise InterruptedError(FAULT_MESSAGE)
        return original_commit(version, **metadata)

    with mock.patch.object(TableVersion, "commit", commit_or_fail), pytest.raises(
        Exception, match=FAULT_MESSAGE
    ):
        yield
