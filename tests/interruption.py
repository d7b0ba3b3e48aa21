"""Fault injection that interrupts a job between writing and committing its output."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from closequarters.sources.files import SharedPath


@contextmanager
def stopped_before_publishing(table: str) -> Iterator[None]:
    """Inject a failure between writing and committing new rows for ``table``, and assert that the block raises it."""
    original_publish = SharedPath.publish_text

    def fail_or_publish(path: SharedPath, text: str) -> None:
        if f"/{table}/" in str(path):
            raise InterruptedError("stopped by the test")
        original_publish(path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(SharedPath, "publish_text", fail_or_publish)
        yield
