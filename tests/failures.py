"""Fault injection helpers that fail a job at a chosen write."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from ticksieve.sources.storage import Folder
from ticksieve.tables.catalog import Table, TableSpec

INJECTED_FAILURE_MESSAGE = "interrupted for the test"


@contextmanager
def interrupted(spec: TableSpec, skip: int = 0) -> Iterator[None]:
    """Inject and expect a failure after a write to table ``spec``, ignoring the first ``skip``."""
    write_counter = count()

    def inject_failure(method):
        def wrapper(table: Table, *args, **kwargs) -> None:
            method(table, *args, **kwargs)
            if table.spec is spec and next(write_counter) >= skip:
                raise OSError(INJECTED_FAILURE_MESSAGE)

        return wrapper

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(Table, "append", inject_failure(Table.append))
        patch.setattr(Table, "overwrite", inject_failure(Table.overwrite))
        yield


@contextmanager
def dying_at(step: int) -> Iterator[None]:
    """Inject and expect a failure after the ``step``-th rename or partition drop (zero-based)."""
    step_counter = count()

    def inject_failure(method):
        def wrapper(*args) -> None:
            method(*args)
            if next(step_counter) >= step:
                raise OSError(INJECTED_FAILURE_MESSAGE)

        return wrapper

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(Folder, "move_to", inject_failure(Folder.move_to))
        patch.setattr(Table, "drop", inject_failure(Table.drop))
        yield
