"""Cluster documents by the cosine similarity of their tf-idf vectors.

k-means on raw sparse vectors stalls immediately, because each document is closest to the centroid
it contributes to. Clusters are therefore initialized in the latent space, where topics are well
separated, and then refined over the full vocabulary.
"""

from typing import NamedTuple

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordwing.functions.evaluation import let
from wordwing.models import latent
from wordwing.models.term_matrix import TermMatrix, aggregate_matrix
from wordwing.operators.index import collect_in_rank_order
from wordwing.plans.ordering import top_per_group
from wordwing.plans.scratch import materialize, materialize_and_measure

# Spark's KMeans requires an iteration limit. With this value, only the tolerance stops it.
NO_LIMIT = 2**31 - 1


class Clustering(NamedTuple):
    """Each document's ``cluster`` assignment, and each term's vector of weight sums by cluster."""

    members: DataFrame
    term_sums: DataFrame


def init_latent_clusters(matrix: TermMatrix, k: int, seed: int = 0) -> DataFrame:
    """Assign each document ``id`` an initial ``cluster`` by k-means on normalized latent vectors."""
    if matrix.n_documents == 0 or k == 1:
        return matrix.documents.select(
            F.col("line_id").alias("id"), F.lit(0).alias("cluster")
        )
    coordinates = matrix.spread(latent.fit(matrix, k + k // 3, seed=seed).coordinates)
    l2_norm = F.sqrt(F.aggregate("vector", F.lit(1e-300), lambda acc, x: acc + x * x))
    unit_vector = let(l2_norm, lambda norm: F.transform("vector", lambda x: x / norm))
    points = materialize(
        coordinates.select("id", array_to_vector(unit_vector).alias("features"))
    )
    model = KMeans(
        k=k, seed=seed, tol=0.01, maxIter=NO_LIMIT, predictionCol="cluster"
    ).fit(points)
    return model.transform(points).select("id", "cluster")


def sum_weights_by_cluster(
    matrix: TermMatrix, assignments: DataFrame, k: int
) -> DataFrame:
    """Sum each term's weights within each of the ``k`` clusters."""
    one_hot = F.transform(
        F.sequence(F.lit(0), F.lit(k - 1)),
        lambda i: (i == F.col("cluster")).cast("double"),
    )
    return materialize(
        matrix.transposed_times(assignments.select("id", one_hot.alias("vector")), k)
    )


def argmax(vector: str = "vector") -> Column:
    """Return the zero-based index of a vector's largest element."""
    return (F.array_position(vector, F.array_max(vector)) - 1).cast("int")


def fit(
    matrix: TermMatrix, k: int = 12, min_stable_ratio: float = 0.98, seed: int = 0
) -> Clustering:
    """Refine ``k`` clusters until ``min_stable_ratio`` of documents are nearest their own centroid."""
    assignments = init_latent_clusters(matrix, k, seed)
    while True:
        term_sums = sum_weights_by_cluster(matrix, assignments, k)
        nearest = _centroid_similarities(matrix, term_sums, k).select(
            "id", argmax().alias("nearest")
        )
        # A join would square Spark's size estimate on every iteration, making query planning slow.
        grouped = assignments.unionByName(nearest, allowMissingColumns=True).groupBy(
            "id"
        )
        merged, metrics = materialize_and_measure(
            grouped.agg(
                F.max("cluster").alias("cluster"), F.max("nearest").alias("nearest")
            ),
            settled=F.count_if(F.col("cluster") == F.col("nearest")),
        )
        if metrics["settled"] >= min_stable_ratio * matrix.n_documents:
            return Clustering(merged.drop("nearest"), term_sums)
        assignments = merged.select("id", F.col("nearest").alias("cluster"))


def _centroid_similarities(
    matrix: TermMatrix, term_sums: DataFrame, k: int
) -> DataFrame:
    """Return each document's cosine similarity to every centroid, or 0 for an empty cluster."""
    norms = np.sqrt(
        aggregate_matrix(term_sums, k, lambda part: np.square(part).sum(axis=0))
    )
    norms[norms == 0] = 1
    return matrix.to_documents(
        term_sums, k, lambda block, sums: block.times(sums) / norms
    )


def leading_terms(
    term_vectors: DataFrame, vocabulary: DataFrame, index_col: str, n: int = 10
) -> DataFrame:
    """Return the top ``n`` terms (``leading_terms``) per vector dimension, keyed by ``index_col``.

    A term's weight in a dimension is scaled by that dimension's fraction of the term's total
    weight, so that globally common words do not rank first in every list.
    """
    total = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x)
    scores = (
        term_vectors.join(vocabulary, "id")
        .withColumn("total", total)
        .select("term", "total", F.posexplode("vector").alias(index_col, "weight"))
        .filter(F.col("weight") > 0)
        .withColumn("score", F.col("weight") * F.col("weight") / F.col("total"))
    )
    top_terms = top_per_group(scores, [index_col], [F.col("score").desc(), "term"], n)
    return top_terms.groupBy(index_col).agg(
        collect_in_rank_order("term").alias("leading_terms")
    )
