"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordwing.plans.scratch import materialize, materialize_and_measure
from wordwing.plans.skew import lookup_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges from a ``high`` id to a ``low`` id, map each node to its component's minimum id.

    The minimum id has no row of its own. The number of iterations grows logarithmically with
    component size, and a node's neighbours are only aggregated, never collected into a list.
    """
    edges = materialize(edges.select("high", "low").distinct())
    while True:
        nodes, metrics = materialize_and_measure(
            _neighbourhoods(edges),
            unsettled=F.count_if((F.col("n_lower") > 0) & (F.col("n_links") > 1)),
        )
        if not metrics["unsettled"]:
            return edges
        edges = materialize(_small_star(materialize(_large_star(edges, nodes))))


def _neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return each node's minimum id among itself and its neighbours, degree and lower neighbour count."""
    endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
    return endpoints.groupBy("node").agg(
        F.min("low").alias("least"),
        F.count("*").alias("n_links"),
        F.count_if(F.col("low") < F.col("node")).alias("n_lower"),
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum id in its neighbourhood."""
    min_ids = nodes.select(F.col("node").alias("low"), "least", "n_links")
    joined = lookup_join(edges, min_ids, ["low"], counted_in="n_links")
    return joined.select("high", F.col("least").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum id among them."""
    min_ids = edges.groupBy("high").agg(
        F.min("low").alias("least"), F.count("*").alias("n_links")
    )
    joined = lookup_join(edges, min_ids, ["high"], counted_in="n_links")
    node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return joined.select(node.alias("high"), F.col("least").alias("low")).distinct()
