"""Read-only search jobs that query an editable index in multiple passes.

Each job reads from snapshots, so concurrent edits cannot affect its result. Duplicate phrases in
the search log are evaluated once, and a phrase with no usable terms returns no results.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordwing.jobs.editable_index import Snapshot
from wordwing.operators import feedback, search
from wordwing.operators.feedback import FeedbackConfig
from wordwing.plans.scratch import materialize
from wordwing.sources.tables import read_with_schema


def expand_searches(
    spark: SparkSession,
    index_path: str,
    searches_path: str,
    n_results: int = 10,
    settings: FeedbackConfig = FeedbackConfig(),
) -> DataFrame:
    """Expand each logged search with keywords from its top results, and run it again.

    This is pseudo-relevance feedback. A document's score is the sum of weight * tf * idf over the
    original query terms and the ``added_terms``. No document is tokenized again: the top results
    are fetched from the stored forward index by id, and postings are read by term.
    """
    snapshot = Snapshot(spark, index_path)

    def run_expanded_queries(phrases: DataFrame) -> DataFrame:
        query_terms = snapshot.terms_of(phrases)
        initial_results = snapshot.best_documents(query_terms, settings.n_leaders)
        feedback_docs = materialize(
            initial_results.select("search", "doc_key").distinct()
        )
        forward_index = materialize(snapshot.documents(feedback_docs.select("doc_key")))
        dictionary = snapshot.dictionary(
            forward_index.select(F.explode("counts.term").alias("term"))
        )
        keywords = feedback.extract_keywords(
            forward_index, dictionary, snapshot.n_docs, settings.n_keywords
        )
        expansion_terms = materialize(
            feedback.added_terms(query_terms, feedback_docs, keywords, settings)
        )
        expanded_queries = query_terms.withColumn("weight", F.lit(1.0)).unionByName(
            expansion_terms.drop("rank")
        )
        terms_by_rank = F.sort_array(F.collect_list(F.struct("rank", "term")))["term"]
        expansion_lists = expansion_terms.groupBy("search").agg(
            terms_by_rank.alias("added_terms")
        )
        return (
            snapshot.best_documents(expanded_queries, n_results)
            .join(expansion_lists.hint("merge"), "search", "left")
            .withColumn("added_terms", F.coalesce("added_terms", F.array()))
            .withColumnRenamed("search", "digest")
        )

    return search.run_per_distinct_phrase(
        read_with_schema(spark, searches_path, "searches"),
        run_expanded_queries,
        "inner",
    )


def compare_rankings(
    spark: SparkSession,
    index_path: str,
    searches_path: str,
    since: int,
    n_results: int = 10,
) -> DataFrame:
    """Compare each logged search's results between index version ``since`` and the latest version.

    Returns a row for each document id that ``entered`` or ``left`` the results, or that ``rose``
    or ``fell`` in rank. If several documents share an id, the best rank is used.
    """
    snapshots = {
        "old": Snapshot(spark, index_path, since),
        "new": Snapshot(spark, index_path),
    }
    old_rank = F.col("old_rank")
    new_rank = F.col("new_rank")
    change_type = (
        F.when(old_rank.isNull(), "entered")
        .when(new_rank.isNull(), "left")
        .when(new_rank < old_rank, "rose")
        .when(new_rank > old_rank, "fell")
    )

    def diff_rankings(phrases: DataFrame) -> DataFrame:
        old_results, new_results = (
            snapshot.best_documents(snapshot.terms_of(phrases), n_results).select(
                F.col("search").alias("digest"),
                "doc_key",
                F.col("rank").alias(f"{label}_rank"),
            )
            for label, snapshot in snapshots.items()
        )
        return (
            old_results.unionByName(new_results, allowMissingColumns=True)
            .groupBy("digest", "doc_key")
            .agg(F.min(old_rank).alias("old_rank"), F.min(new_rank).alias("new_rank"))
            .withColumn("change", change_type)
            .dropna(subset="change")
        )

    return search.run_per_distinct_phrase(
        read_with_schema(spark, searches_path, "searches"), diff_rankings, "inner"
    )
