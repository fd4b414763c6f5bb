"""Helpers for injecting write failures and detecting which files a run has written."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from footfall.sources.warehouse import Warehouse


@contextmanager
def stopped_before_writing(table: str) -> Iterator[None]:
    """Inject a failure before ``table`` is written and assert that the enclosed job raises it."""
    original_replace = Warehouse.replace

    def replace_or_fail(warehouse, name, rows):
        if name == table:
            raise RuntimeError("stopped by the test")
        return original_replace(warehouse, name, rows)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Warehouse, "replace", replace_or_fail)
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def data_files(warehouse: Warehouse, table: str) -> set[str]:
    """Return the relative paths of a table's Parquet files. Every write uses new file names."""
    table_dir = Path(warehouse.path(table))
    return {str(file.relative_to(table_dir)) for file in table_dir.rglob("*.parquet")}
