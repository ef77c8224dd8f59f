"""Fault injection: fail a job after its data files are written but before they are committed to the table."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from tillroll.sources.files import HadoopFiles


@contextmanager
def stopped_before(table: str, version: int = 1) -> Iterator[None]:
    """Inject a failure just before ``version`` of ``table`` is committed, and assert that the job raises it."""
    original_create_text = HadoopFiles.create_text

    def create_text_or_fail(files: HadoopFiles, name: str, text: str) -> None:
        if files.root.endswith(f"/{table}") and name.endswith(f"{version:010d}.json"):
            raise OSError("stopped for the test")
        original_create_text(files, name, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(HadoopFiles, "create_text", create_text_or_fail)
        yield
