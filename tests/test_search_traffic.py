"""Tests for ranked search shuffle volume as the query and shard counts grow."""

from tests.test_search_effort import build_posting_blocks, rank_and_verify
from tests.traffic import traffic
from wordwing.plans import limits


def test_queries_are_not_shuffled_once_per_shard(spark, monkeypatch):
    monkeypatch.setattr(limits, "tasks_for", lambda *_: 12)
    documents = [(str(n), "bread" if n % 8 else "comet") for n in range(64 * 40)]
    blocks = build_posting_blocks(spark, documents)
    shuffled_rows = {}
    for n_searches in (1, 201):
        with traffic(spark) as metrics:
            rank_and_verify(blocks, documents, ["comet"] * n_searches, 1)
        shuffled_rows[n_searches] = metrics["rows"]
    # Every shard has a hit tied for the top rank, so one hit per shard must be shuffled.
    assert (shuffled_rows[201] - shuffled_rows[1]) / 200 <= 12 + 3
