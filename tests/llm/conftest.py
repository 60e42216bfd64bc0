"""Fixtures for the corpus operators."""

import pytest

from tests.llm.samples import table
from tests.settings import LARGE_SCALE_CONF, session_settings
from wordwing.llm import tokens
from wordwing.plans import limits


@pytest.fixture
def no_documents(spark):
    return table(spark, "documents", [])


@pytest.fixture
def in_small_pieces(spark, monkeypatch):
    """Simulate a large corpus by forcing many blocks, buckets and tiles, with broadcasts off."""
    monkeypatch.setattr(tokens, "BLOCK_BYTES", 2000)
    with session_settings(spark, LARGE_SCALE_CONF | {limits.ROWS_PER_TASK_KEY: "8000"}):
        yield
