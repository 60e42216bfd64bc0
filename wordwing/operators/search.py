"""Search operators. Query phrases are tokenized exactly like documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordwing.functions.numeric import zero_if_null
from wordwing.functions.text import STANDARD_ANALYZER, Analyzer
from wordwing.operators import index
from wordwing.plans.ordering import top_per_group
from wordwing.plans.scratch import materialize
from wordwing.plans.skew import fan_out_join, salted_join


def _distinct_terms(text_column: str, analyzer: Analyzer) -> Column:
    return F.array_distinct(analyzer.terms(text_column))


def _top_k_documents(scores: DataFrame, key: str, k: int) -> DataFrame:
    """Return the top ``k`` per key, ranking at nine decimals so summation order cannot break ties."""
    top_k = top_per_group(scores, [key], [F.round("score", 9).desc(), "line_id"], k)
    return top_k.select(key, "rank", "line_id", "score")


def explode_search_terms(
    saved_searches: DataFrame, analyzer: Analyzer = STANDARD_ANALYZER
) -> DataFrame:
    """Return one row per saved search and distinct ``term``, with the search's ``n_terms``."""
    terms = saved_searches.select(
        "saved_id", _distinct_terms("phrase", analyzer).alias("terms")
    )
    with_counts = terms.withColumn("n_terms", F.size("terms"))
    return with_counts.select("saved_id", "n_terms", F.explode("terms").alias("term"))


def search_index(
    top_index: DataFrame,
    searches: DataFrame,
    k: int = 10,
    analyzer: Analyzer = STANDARD_ANALYZER,
) -> DataFrame:
    """Return the top ``k`` documents per logged search, by summed tf-idf in ``top_index``."""
    entries = top_index.filter(F.col("tfidf") > 0).select("term", "line_id", "tfidf")

    def rank_documents(phrases: DataFrame) -> DataFrame:
        matches = _lookup_index_entries(phrases, entries, analyzer).groupBy(
            "digest", "line_id"
        )
        return _top_k_documents(matches.agg(F.sum("tfidf").alias("score")), "digest", k)

    return run_per_distinct_phrase(searches, rank_documents, "inner")


def compare_index_coverage(
    searches: DataFrame,
    standard: tuple[DataFrame, Analyzer],
    custom: tuple[DataFrame, Analyzer],
) -> DataFrame:
    """Count the documents each logged search matches in each of two indexes, and in both.

    ``standard`` and ``custom`` each pair an index with the analyzer used to build it.
    """

    def count_matches(phrases: DataFrame) -> DataFrame:
        standard_hits, custom_hits = (
            _lookup_index_entries(
                phrases, top_index.select("term", "line_id"), analyzer
            )
            for top_index, analyzer in (standard, custom)
        )
        in_standard = ~F.col("only_custom")
        in_custom = F.col("in_custom")
        return (
            standard_hits.withColumn("custom", F.lit(False))
            .unionByName(custom_hits.withColumn("custom", F.lit(True)))
            .groupBy("digest", "line_id")
            .agg(
                F.bool_and("custom").alias("only_custom"),
                F.bool_or("custom").alias("in_custom"),
            )
            .groupBy("digest")
            .agg(
                F.count_if(in_standard).alias("n_standard"),
                F.count_if(in_custom).alias("n_custom"),
                F.count_if(in_standard & in_custom).alias("n_both"),
            )
        )

    return run_per_distinct_phrase(searches, count_matches, "left").fillna(0)


def run_per_distinct_phrase(
    searches: DataFrame, search_fn: Callable[[DataFrame], DataFrame], how: str
) -> DataFrame:
    """Evaluate each distinct phrase once, as popular ones recur, and join results back by digest."""
    queries = materialize(
        searches.select("search_id", F.coalesce("phrase", F.lit("")).alias("phrase"))
        .distinct()
        .withColumn("digest", F.unhex(F.sha2("phrase", 256)))
    )
    phrases = queries.groupBy("digest", "phrase").agg(F.count("*").alias("n_rows"))
    results = salted_join(
        queries.drop("phrase"), search_fn(phrases), ["digest"], how, counts=phrases
    )
    return results.drop("digest")


def phrase_terms(phrases: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Return one row per phrase ``digest`` and distinct ``term``."""
    return phrases.select(
        "digest", F.explode(_distinct_terms("phrase", analyzer)).alias("term")
    )


def _lookup_index_entries(
    phrases: DataFrame, entries: DataFrame, analyzer: Analyzer
) -> DataFrame:
    """Return the index entries for each phrase's distinct terms."""
    return fan_out_join(entries, phrase_terms(phrases, analyzer), ["term"])


def cosine_search(
    corpus: index.Corpus,
    saved_searches: DataFrame,
    k: int = 20,
    analyzer: Analyzer = STANDARD_ANALYZER,
) -> DataFrame:
    """Return the top ``k`` documents per saved search, by cosine similarity of full tf-idf vectors.

    The query vector weights each in-vocabulary term by its idf.
    """
    dictionary = materialize(index.dictionary(corpus))
    informative_terms = dictionary.filter(F.col("idf") > 0)
    squared_idf = F.col("idf") * F.col("idf")
    query_norm = F.sqrt(F.sum(squared_idf).over(Window.partitionBy("saved_id")))
    # "gain" is the contribution of one unit of tf to the dot product with the normalized query.
    weights = fan_out_join(
        informative_terms, explode_search_terms(saved_searches, analyzer), ["term"]
    ).select("saved_id", "term", (squared_idf / query_norm).alias("gain"))
    postings = index.postings(corpus.forward).select("line_id", "term", "tf")
    dot_products = (
        fan_out_join(postings, weights, ["term"])
        .groupBy("saved_id", "line_id")
        .agg(F.sum(F.col("tf") * F.col("gain")).alias("product"))
    )
    doc_norms = (
        index.build_weighted_postings(corpus, dictionary)
        .groupBy("line_id")
        .agg(F.sqrt(F.sum(F.col("tfidf") * F.col("tfidf"))).alias("length"))
    )
    cosine = F.col("product") / F.col("length")
    scores = dot_products.join(doc_norms.hint("merge"), "line_id").withColumn(
        "score", cosine
    )
    return _top_k_documents(scores, "saved_id", k)


def find_term_matches(
    documents: DataFrame,
    saved_searches: DataFrame,
    analyzer: Analyzer = STANDARD_ANALYZER,
) -> DataFrame:
    """Return the (document, saved search) pairs that share at least one term.

    ``has_all`` is true if the document contains every search term. The columns of ``documents``
    other than ``text`` must uniquely identify a document, and are preserved.
    """
    id_columns = documents.drop("text").columns
    doc_terms = documents.select(
        *id_columns, F.explode(_distinct_terms("text", analyzer)).alias("term")
    )
    return (
        fan_out_join(
            doc_terms, explode_search_terms(saved_searches, analyzer), ["term"]
        )
        .groupBy(*id_columns, "saved_id")
        .agg((F.count("*") == F.max("n_terms")).alias("has_all"))
    )


def count_matching_documents(
    documents: DataFrame,
    saved_searches: DataFrame,
    analyzer: Analyzer = STANDARD_ANALYZER,
) -> DataFrame:
    """For each saved search, count the documents containing any of its terms and all of them."""
    counts = (
        find_term_matches(documents.select("line_id", "text"), saved_searches, analyzer)
        .groupBy("saved_id")
        .agg(
            F.count("*").alias("n_any"),
            F.count_if("has_all").alias("n_all"),
            F.min(F.when(F.col("has_all"), F.col("line_id"))).alias("first_line_id"),
        )
    )
    return saved_searches.join(counts, "saved_id", "left").select(
        "saved_id",
        F.size(_distinct_terms("phrase", analyzer)).alias("n_terms"),
        zero_if_null("n_any").alias("n_any"),
        zero_if_null("n_all").alias("n_all"),
        "first_line_id",
    )


def find_phrase_matches(
    documents: DataFrame,
    saved_searches: DataFrame,
    analyzer: Analyzer = STANDARD_ANALYZER,
) -> DataFrame:
    """Return the count and first position of exact phrase matches per saved search and document.

    Phrases are joined on bigrams, which are far more selective than single terms. Each matching
    bigram implies a start position for the phrase, and a position is a hit if all bigrams agree on
    it. A single-term phrase has an empty ``next_term``, which is also emitted for every document term.
    """
    query_bigrams = (
        index.explode_terms(
            saved_searches.select("saved_id", F.col("phrase").alias("text")), analyzer
        )
        .withColumn("n_steps", F.greatest(F.col("n_terms") - 1, F.lit(1)))
        .filter(F.col("pos") <= F.col("n_steps"))
        .withColumnRenamed("pos", "step")
        .fillna({"next_term": ""})
        .drop("n_terms")
    )
    next_terms = F.array_compact(F.array("next_term", F.lit("")))
    doc_bigrams = index.explode_terms(
        documents.select("line_id", "text"), analyzer
    ).select("line_id", "pos", "term", F.explode(next_terms).alias("next_term"))
    start = F.col("pos") - F.col("step") + 1
    return (
        fan_out_join(doc_bigrams, query_bigrams, ["term", "next_term"])
        .groupBy("saved_id", "line_id", "n_steps", start.alias("start"))
        .count()
        .filter(F.col("count") == F.col("n_steps"))
        .groupBy("saved_id", "line_id")
        .agg(F.count("*").alias("n_hits"), F.min("start").alias("first_pos"))
    )
