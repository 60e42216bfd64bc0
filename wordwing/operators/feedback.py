"""Query expansion by pseudo-relevance feedback (Rocchio, 1971).

A query's top results, the feedback documents, are assumed to be relevant. Each votes for its
keywords, and the keywords with the most votes are added to the query at a lower weight. This finds
documents on the same topic that contain none of the original query terms.

Keywords are extracted once per document, however many queries use it for feedback, so a query
costs at most ``n_leaders * n_keywords`` rows regardless of document length.
"""

from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordwing.operators import index
from wordwing.plans.ordering import top_per_group
from wordwing.plans.skew import lookup_join


@dataclass(frozen=True)
class FeedbackConfig:
    """Query expansion settings.

    Original query terms have weight 1. An expansion term has weight ``added_weight`` if all
    ``n_leaders`` feedback documents vote for it.
    """

    n_leaders: int = 5
    n_keywords: int = 20
    n_added: int = 5
    added_weight: float = 0.5

    def __post_init__(self):
        if min(astuple(self)) <= 0:
            raise ValueError(f"all settings must be positive, got {self}")


def extract_keywords(
    forward_index: DataFrame, dictionary: DataFrame, n_docs: int, n_keywords: int
) -> DataFrame:
    """Return the top terms of each ``doc_key`` by ``salience``, the term count times idf.

    ``dictionary`` provides each term's ``df``. Terms that occur in only one document are excluded,
    since they cannot match any other. Documents that share an id share their keywords.
    """
    idf = index.idf(n_docs)
    informative_terms = dictionary.filter((F.col("df") > 1) & (idf > 0)).select(
        "term", idf.alias("idf")
    )
    doc_terms = lookup_join(
        forward_index.select("doc_key", F.inline("counts")), informative_terms, ["term"]
    )
    salience = F.round(F.max(F.col("freq") * F.col("idf")), 9).alias("salience")
    scored_terms = doc_terms.groupBy("doc_key", "term").agg(salience)
    order = [F.desc("salience"), "term"]
    return top_per_group(scored_terms, ["doc_key"], order, n_keywords).drop("rank")


def added_terms(
    query_terms: DataFrame,
    feedback_docs: DataFrame,
    doc_keywords: DataFrame,
    config: FeedbackConfig,
) -> DataFrame:
    """Return the expansion terms for each ``search``, with their ``rank`` and ``weight``.

    ``query_terms`` has each query's original terms, ``feedback_docs`` the distinct ids of its top
    results, and ``doc_keywords`` their keywords from ``extract_keywords``. Ties in votes are broken
    by highest salience, then by term.
    """
    by_query_term = lookup_join(feedback_docs, doc_keywords, ["doc_key"]).groupBy(
        "search", "term"
    )
    votes = by_query_term.agg(
        F.count("*").alias("votes"), F.max("salience").alias("salience")
    )
    candidates = votes.join(query_terms.hint("merge"), ["search", "term"], "left_anti")
    order = [F.desc("votes"), F.desc("salience"), "term"]
    weight = (config.added_weight * F.col("votes") / config.n_leaders).alias("weight")
    expansion_terms = top_per_group(candidates, ["search"], order, config.n_added)
    return expansion_terms.select("search", "term", "rank", weight)
