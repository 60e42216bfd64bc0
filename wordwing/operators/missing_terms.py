"""Find search terms that are missing from the index and suggest spelling corrections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordwing.functions.text import STANDARD_ANALYZER, Analyzer
from wordwing.plans.ordering import with_running_totals, top_per_group
from wordwing.plans.scratch import materialize
from wordwing.plans.skew import fan_out_join, ensure_min_partitions

# Candidates are matched on a prefix of this length, which limits the variants of a long term.
VARIANT_PREFIX_LENGTH = 10


def find_unmatched_terms(
    documents: DataFrame, searches: DataFrame, analyzer: Analyzer = STANDARD_ANALYZER
) -> DataFrame:
    """Return each searched ``term`` found in no document, with its ``n_searches`` and ``rank``."""
    missing_terms = materialize(
        _count_missing_terms(
            _document_frequencies(documents, analyzer), searches, analyzer
        )
    )
    ranked_terms = with_running_totals(
        missing_terms, [], [F.col("n_searches").desc(), "term"], {"rank": F.lit(1)}
    )
    return ranked_terms.select("term", "n_searches", "rank")


def suggest_spellings(
    documents: DataFrame,
    searches: DataFrame,
    k: int = 3,
    max_distance: int = 2,
    analyzer: Analyzer = STANDARD_ANALYZER,
) -> DataFrame:
    """Return the ``k`` nearest indexed terms by edit ``distance`` for each unmatched ``term``.

    Ties go to the ``suggestion`` with the higher document frequency (``df``). Candidates come from
    symmetric deletion: if two terms are within d edits, deleting at most d characters from each
    prefix makes the prefixes equal. Joining on these variants therefore misses no suggestion, and
    each candidate is then verified by Levenshtein distance.
    """
    vocabulary = ensure_min_partitions(
        materialize(_document_frequencies(documents, analyzer)), "term"
    )
    variant = F.explode(_deletion_variants("term", max_distance)).alias("variant")
    query_variants = _count_missing_terms(vocabulary, searches, analyzer).select(
        "term", variant
    )
    vocabulary_variants = vocabulary.select(
        F.col("term").alias("suggestion"), "df", variant
    )
    matches = (
        fan_out_join(vocabulary_variants, query_variants, ["variant"])
        .withColumn("distance", F.levenshtein("term", "suggestion", max_distance))
        .filter(F.col("distance") > 0)
        .drop("variant")
        .distinct()
    )
    top_matches = top_per_group(
        matches, ["term"], ["distance", F.col("df").desc(), "suggestion"], k
    )
    return top_matches.select("term", "rank", "suggestion", "distance", "df")


def _document_frequencies(documents: DataFrame, analyzer: Analyzer) -> DataFrame:
    document_terms = documents.select(
        F.explode(F.array_distinct(analyzer.terms("text"))).alias("term")
    )
    return document_terms.groupBy("term").agg(F.count("*").alias("df"))


def _count_missing_terms(
    vocabulary: DataFrame, searches: DataFrame, analyzer: Analyzer
) -> DataFrame:
    return (
        searches.select("search_id", "phrase")
        .distinct()
        .select(F.explode(F.array_distinct(analyzer.terms("phrase"))).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("n_searches"))
        .join(vocabulary.hint("merge"), "term", "left_anti")
    )


def _deletion_variants(term: str, max_deletions: int) -> Column:
    """Generate all variants of a term's prefix with up to ``max_deletions`` characters deleted."""

    def delete_at_most_one_char(text: Column) -> Column:
        positions = F.sequence(F.lit(0), F.length(text))
        return F.transform(
            positions, lambda pos: F.concat(F.left(text, pos), F.substr(text, pos + 2))
        )

    variants = F.array(F.substring(term, 1, VARIANT_PREFIX_LENGTH))
    for _ in range(max_deletions):
        variants = F.array_distinct(
            F.flatten(F.transform(variants, delete_at_most_one_char))
        )
    return variants
