"""Tests for shuffle and broadcast behaviour in a single PageRank iteration."""

import pytest

from tests.scans import get_physical_plan
from tests.traffic import traffic
from wordwing.operators import pagerank


def test_iteration_does_not_broadcast_scores_or_shuffle_edges(spark):
    edges_df = spark.range(200_000).selectExpr(
        "id % 500 as name",
        "(id % 500 + id div 500 + 1) % 500 as target",
        "1 + rand(1) as weight",
    )
    with pagerank.Graph.of(edges_df).in_place() as graph, traffic(
        spark
    ) as shuffle_metrics:
        state_df = graph.with_inflow(graph.start(y=1.0), "y")
        assert sum(row.inflow for row in state_df.collect()) == pytest.approx(
            500 * pagerank.DAMPING
        )
    assert "Broadcast" not in get_physical_plan(state_df)
    assert shuffle_metrics["bytes"] < 2 * 200_000
