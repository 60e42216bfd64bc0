"""Fault injection helpers that fail a job at a specific point."""

from contextlib import contextmanager
from unittest.mock import patch

from wordwing.sources import files


class SimulatedFailure(Exception):
    """Raised when an injected fault is triggered."""


@contextmanager
def stop_before_commit(table_name):
    """Fail writes to the ``table_name`` directory after the data is written, before the commit."""
    original_write_note = files.write_note

    def fail_on_commit(spark, path, text):
        if f"/{table_name}/commits/" in path:
            raise SimulatedFailure(path)
        original_write_note(spark, path, text)

    with patch.object(files, "write_note", fail_on_commit):
        yield
