"""PageRank of airports in the flight network and of terms in the corpus.

Scores are the solution of ``y = 1 + DAMPING * (incoming contributions)``, normalized to sum to 1.
This is equivalent to PageRank with dangling nodes distributing their score uniformly, but needs no
global sum while iterating. If every node's absolute residual is at most e, the relative error of
every ``y`` is at most e, which is what ``tolerance`` bounds.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordwing.functions.arrays import encode_node_ids
from wordwing.functions.clock import month_start
from wordwing.functions.numeric import zero_if_null
from wordwing.operators.flights import flown
from wordwing.plans import limits
from wordwing.plans.scratch import in_join_order, materialize, materialize_and_measure
from wordwing.plans.skew import lookup_join, split_by_group_size, with_group_totals

log = logging.getLogger(__name__)

DAMPING = 0.85
TOLERANCE = 1e-10
# Approximate number of links per row of a node's adjacency list.
LINKS_PER_CHUNK = 10_000
CHUNK_KEY = ["node", "chunk"]
# Packed links are smaller than rows, so this many count as one row when sizing tasks.
LINKS_PER_ROW = 10


def compute_airport_pagerank(
    flights: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compute each airport's PageRank per month, treating each flight as a link.

    Each month is aggregated by route and solved in a single task, unless it has too many routes.
    """
    routes = (
        flown(flights)
        .groupBy(month_start(), "origin", "dest")
        .agg(F.count("*").cast("double").alias("weight"))
    )
    small_months, large_months = split_by_group_size(routes, "month_start")
    scores = small_months.groupBy("month_start").applyInArrow(
        lambda key, month_routes: _solve_month(key[0], month_routes, tolerance),
        "month_start date, airport string, score double",
    )
    if large_months is None:
        return scores
    endpoints = [
        F.struct("month_start", F.col(name).alias("airport"))
        for name in ("origin", "dest")
    ]
    graph = Graph.of(
        large_months.select(*endpoints, "weight").toDF("name", "target", "weight")
    )
    with graph.in_place() as cached_graph:
        raw_scores = graph.named(_solve_directed(cached_graph, tolerance)).select(
            "name.*", "y"
        )
    with_totals = with_group_totals(raw_scores, ["month_start"], total=F.sum("y"))
    return scores.union(
        with_totals.select("month_start", "airport", F.col("y") / F.col("total"))
    )


def compute_term_pagerank(
    bigrams: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compute each term's PageRank in the undirected graph built from ``index.count_bigrams``."""
    both_directions = F.stack(F.lit(2), "term", "next_term", "next_term", "term").alias(
        "name", "target"
    )
    graph = Graph.of(
        bigrams.filter(F.col("term") != F.col("next_term"))
        .select(both_directions, "n")
        .groupBy("name", "target")
        .agg(F.sum("n").cast("double").alias("weight"))
    )
    with graph.in_place() as cached_graph:
        raw_scores = _solve_undirected(cached_graph, tolerance)
    score = F.col("y") / raw_scores.select(F.sum("y")).scalar()
    scores = graph.named(raw_scores).select("name", "n_links", score)
    return scores.toDF("term", "n_neighbours", "score")


def _solve_month(start_date: pa.Scalar, routes: pa.Table, tolerance: float) -> pa.Table:
    airports, origins, dests = encode_node_ids(routes, "origin", "dest")
    weights = routes["weight"].to_numpy()
    transition_weights = DAMPING * weights / np.bincount(origins, weights)[origins]
    y = delta = np.ones(len(airports))
    while delta.max() > tolerance:
        delta = np.bincount(dests, transition_weights * delta[origins], len(airports))
        y = y + delta
    month = pa.repeat(start_date, len(airports))
    return pa.table({"month_start": month, "airport": airports, "score": y / y.sum()})


@dataclass(frozen=True)
class Graph:
    """A graph prepared for iterative computation. Each ``node`` ID is the hash of the node's name.

    Adjacency lists are split into ``chunks`` of bounded size and distributed across tasks, so
    high-degree nodes do not cause stragglers.
    """

    nodes: DataFrame
    chunks: DataFrame
    n_links: int

    @classmethod
    def of(cls, named_links: DataFrame) -> "Graph":
        """Build a graph from distinct links with ``name``, ``target`` and ``weight`` columns."""
        links = materialize(named_links)
        chunk_size = min(LINKS_PER_CHUNK, limits.rows_per_task(links.sparkSession))
        endpoints = F.stack(F.lit(2), "name", "weight", "target", F.lit(None))
        nodes, metrics = materialize_and_measure(
            links.select(endpoints.alias("name", "weight"))
            .groupBy("name")
            .agg(F.sum("weight").alias("degree"), F.count("weight").alias("n_links"))
            .withColumn("node", F.xxhash64("name"))
            .withColumn("n_chunks", F.floor(F.col("n_links") / chunk_size) + 1),
            links=F.sum("n_links"),
        )
        hashed = links.select(F.xxhash64("name"), F.xxhash64("target"), "weight")
        hubs = nodes.filter(F.col("n_chunks") > 1).select("node", "n_links", "n_chunks")
        chunk = zero_if_null(F.pmod("target", "n_chunks")).alias("chunk")
        chunks = (
            lookup_join(
                hashed.toDF("node", "target", "weight"),
                hubs,
                ["node"],
                "left",
                "n_links",
            )
            .groupBy("node", chunk)
            .agg(F.collect_list(F.struct("target", "weight")).alias("links"))
            .select("node", "chunk", "links.target", "links.weight")
        )
        return cls(nodes, materialize(chunks), metrics["links"])

    @contextmanager
    def in_place(self) -> Iterator["Graph"]:
        """Yield this graph with its chunks cached in join order, so iterations don't shuffle links."""
        n_tasks = limits.tasks_for(
            self.chunks.sparkSession, self.n_links // LINKS_PER_ROW
        )
        with in_join_order(self.chunks, CHUNK_KEY, n_tasks) as cached_chunks:
            # Spark only knows a cache's partitioning once it has been materialized.
            cached_chunks.count()
            yield replace(self, chunks=cached_chunks)

    def start(self, **initial_values: float) -> DataFrame:
        """Return the initial solver state, with the same ``initial_values`` for every node."""
        columns = {name: F.lit(value) for name, value in initial_values.items()}
        return self.nodes.select("node", "degree", "n_chunks").withColumns(columns)

    def with_inflow(self, state: DataFrame, value_col: str) -> DataFrame:
        """Propagate ``value_col`` along all links and add each node's damped sum as ``inflow``.

        The rates are shuffled to their chunks, because a broadcast would send them all through the
        driver on every iteration.
        """
        chunk = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n_chunks") - 1))
        rate = DAMPING * F.col(value_col) / F.col("degree")
        rates = state.select("node", chunk.alias("chunk"), rate.alias("rate"))
        inflows = (
            self.chunks.join(rates.hint("merge"), CHUNK_KEY)
            .select("rate", F.inline(F.arrays_zip("target", "weight")))
            .groupBy(F.col("target").alias("node"))
            .agg(F.sum(F.col("rate") * F.col("weight")).alias("inflow"))
        )
        return state.join(inflows.hint("merge"), "node", "left").fillna({"inflow": 0.0})

    def named(self, state: DataFrame) -> DataFrame:
        """Join each node's ``name`` and ``n_links`` with its ``y`` from a solver state."""
        return self.nodes.join(state.select("node", "y").hint("merge"), "node")


def _solve_directed(graph: Graph, tolerance: float) -> DataFrame:
    """Solve for each node's ``y`` by propagating score deltas until all are within tolerance."""
    state = graph.start(y=1.0, flowing=1.0)
    max_delta = 1.0
    while max_delta > tolerance:
        updated = graph.with_inflow(state, "flowing")
        updated = updated.withColumns(
            {"y": F.col("y") + F.col("inflow"), "flowing": F.col("inflow")}
        )
        state, metrics = materialize_and_measure(
            updated.drop("inflow"), left=F.max("flowing")
        )
        max_delta = metrics["left"]
    return state


def _solve_undirected(graph: Graph, tolerance: float) -> DataFrame:
    """Solve for each node's ``y`` with the conjugate gradient method.

    This takes far fewer iterations than plain propagation. Dividing by the degrees makes an
    undirected graph's linear system symmetric. The Chronopoulos and Gear (1989) variant is used
    because all its inner products can be computed while an iteration is checkpointed.
    """
    state = graph.start(y=0.0, residual=1.0, heading=0.0, effect=0.0)
    residual = F.col("residual")
    residual_matvec = residual - F.col("inflow")
    prev_norm_sq = alpha = None
    while True:
        state, metrics = materialize_and_measure(
            graph.with_inflow(state, "residual"),
            size=F.sum(residual * residual / F.col("degree")),
            curvature=F.sum(residual * residual_matvec / F.col("degree")),
            left=F.max(F.abs("inflow")),
        )
        log.debug("pagerank equations are off by at most %g", metrics["left"])
        if metrics["left"] <= tolerance:
            return state.withColumn("y", F.col("y") + residual + F.col("inflow"))
        norm_sq = metrics["size"]
        beta = norm_sq / prev_norm_sq if prev_norm_sq else 0.0
        alpha = norm_sq / (
            metrics["curvature"] - (beta * norm_sq / alpha if alpha else 0.0)
        )
        direction = residual + beta * F.col("heading")
        direction_matvec = residual_matvec + beta * F.col("effect")
        updates = {
            "y": F.col("y") + alpha * direction,
            "residual": residual - alpha * direction_matvec,
        }
        state = state.withColumns(
            {**updates, "heading": direction, "effect": direction_matvec}
        ).drop("inflow")
        prev_norm_sq = norm_sq
