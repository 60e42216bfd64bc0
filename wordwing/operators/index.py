"""Build the tf-idf inverted index.

Documents are rows with a ``text`` column and any identifying columns. Most functions start from
the forward index, which has one row per document and is built without a shuffle.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordwing.functions.evaluation import evaluate_once
from wordwing.functions.numeric import integer_divide
from wordwing.functions.text import STANDARD_ANALYZER, Analyzer, count_items
from wordwing.plans.ordering import is_small_limit, with_running_totals, top_per_group
from wordwing.plans.scratch import materialize_and_measure
from wordwing.plans.skew import lookup_join, with_group_totals

# Default maximum number of documents indexed per term.
DOCS_PER_TERM = 20
# Sort columns that break ties between documents with equal tf.
TIE_BREAK_COLUMNS = ("doc_key", "line_id")
# Long posting lists are built in chunks of this many entries to spread the work across tasks.
ENTRIES_PER_CHUNK = 100_000
# Spark's size limit for a single value, in bytes, minus headroom for the term.
LONGEST_LINE = 2**31 - 2**20


def build_forward_index(
    documents: DataFrame, analyzer: Analyzer = STANDARD_ANALYZER
) -> DataFrame:
    """Replace each document's ``text`` with ``counts``, its distinct terms and their ``freq``."""
    term_counts = count_items(analyzer.terms("text"), "term", "freq")
    return documents.withColumn("counts", evaluate_once(term_counts)).drop("text")


class Corpus(NamedTuple):
    """A checkpointed forward index and its document count, including documents with no terms."""

    forward: DataFrame
    n_docs: int

    @classmethod
    def of(
        cls, documents: DataFrame, analyzer: Analyzer = STANDARD_ANALYZER
    ) -> "Corpus":
        """Tokenize the documents once and checkpoint the result for multi-pass analyses."""
        forward_index, metrics = materialize_and_measure(
            build_forward_index(documents, analyzer), n=F.count("*")
        )
        return cls(forward_index, metrics["n"])


def postings(forward_index: DataFrame) -> DataFrame:
    """Return one row per document and term, with ``freq``, the document's ``max_freq`` and ``tf``.

    ``tf`` is the augmented term frequency, from 0.5 to 1, which does not favour long documents.
    """
    return (
        forward_index.withColumn("max_freq", F.array_max("counts.freq"))
        .select("*", F.inline("counts"))
        .drop("counts")
        .withColumn("tf", 0.5 + 0.5 * F.col("freq") / F.col("max_freq"))
    )


def idf(n_docs: Column | int, real_division: bool = False) -> Column:
    """Compute the inverse document frequency from the document frequency column ``df``.

    By default ``n_docs / df`` uses integer division, so any term that appears in more than
    half of the documents gets a weight of 0.
    """
    return F.ln(
        n_docs / F.col("df") if real_division else integer_divide(F.lit(n_docs), "df")
    )


def term_totals(forward_index: DataFrame) -> DataFrame:
    """Compute each term's document frequency (``df``) and occurrence count (``total_freq``)."""
    return (
        forward_index.select(F.inline("counts"))
        .groupBy("term")
        .agg(F.count("*").alias("df"), F.sum("freq").alias("total_freq"))
    )


def term_statistics(
    documents: DataFrame, analyzer: Analyzer = STANDARD_ANALYZER
) -> DataFrame:
    """Return the term totals with ``n_docs``, ``idf`` and the real-division ``idf_real``."""
    totals = term_totals(build_forward_index(documents, analyzer))
    n_docs = F.col("n_docs")
    return totals.withColumn(
        "n_docs", documents.select(F.count("*")).scalar()
    ).withColumns({"idf": idf(n_docs), "idf_real": idf(n_docs, real_division=True)})


def dictionary(corpus: Corpus, real_division: bool = False) -> DataFrame:
    """Return every ``term`` with its ``df`` and ``idf``."""
    idf_weight = idf(corpus.n_docs, real_division)
    return term_totals(corpus.forward).select("term", "df", idf_weight.alias("idf"))


def _with_tfidf(entries: DataFrame) -> DataFrame:
    return entries.withColumn("tfidf", F.col("tf") * F.col("idf"))


def build_weighted_postings(
    corpus: Corpus, terms: DataFrame | None = None
) -> DataFrame:
    """Return all postings with a positive ``tfidf``, which form the sparse document vectors.

    Pass ``terms`` to reuse a precomputed ``dictionary`` of the corpus.
    """
    terms = dictionary(corpus) if terms is None else terms
    weighted_postings = lookup_join(
        postings(corpus.forward), terms, ["term"], counted_in="df"
    )
    return _with_tfidf(weighted_postings).filter(F.col("idf") > 0)


def get_top_postings(
    forward_index: DataFrame,
    k: int = DOCS_PER_TERM,
    tie_break: Sequence[str] = TIE_BREAK_COLUMNS,
) -> DataFrame:
    """Return each term's top ``k`` postings by tf (all if ``k`` is 0), with their ``rank``."""
    return top_per_group(
        postings(forward_index), ["term"], [F.col("tf").desc(), *tie_break], k
    )


def build_weighted_index(
    corpus: Corpus,
    k: int = DOCS_PER_TERM,
    tie_break: Sequence[str] = TIE_BREAK_COLUMNS,
    real_division: bool = False,
    drop_zero_idf: bool = False,
) -> DataFrame:
    """Return the top postings with ``df`` (counted before the top-k limit), ``idf`` and ``tfidf``."""
    top_postings = get_top_postings(corpus.forward, k, tie_break)
    terms = dictionary(corpus, real_division)
    if is_small_limit(top_postings.sparkSession, k):
        # The top-k limit removes key skew, and both sides are already partitioned by term.
        index = top_postings.join(terms.hint("merge"), "term")
    else:
        index = lookup_join(top_postings, terms, ["term"], counted_in="df")
    return _with_tfidf(index.filter(F.col("idf") > 0) if drop_zero_idf else index)


def collect_in_rank_order(entry: Column | str) -> Column:
    """Aggregate a group of bounded size into an array of ``entry`` ordered by ``rank``."""
    entry_col = F.col(entry) if isinstance(entry, str) else entry
    return F.sort_array(F.collect_list(F.struct("rank", entry_col.alias("entry"))))[
        "entry"
    ]


def format_posting_lines(
    ranked_postings: DataFrame, k: int = DOCS_PER_TERM
) -> DataFrame:
    """Format the output of ``get_top_postings`` for ``k`` as one ``postings`` string per term.

    The string holds tab-separated ``id:tf`` entries. tf has six decimals and uses integer arithmetic
    so that ties always round up. The job fails if a list exceeds Spark's size limit for one value.
    """
    freq, max_freq = F.col("freq"), F.col("max_freq")
    tf_millionths = integer_divide(
        (max_freq + freq) * 1_000_000 + max_freq, 2 * max_freq
    )
    tf_text = F.when(
        tf_millionths < 1_000_000, F.concat(F.lit("0."), tf_millionths.cast("string"))
    )
    entry = F.concat_ws(":", "doc_key", tf_text.otherwise("1.000000"))
    line_parts = ranked_postings.select("term", "rank", entry.alias("postings"))
    concatenated = F.array_join(collect_in_rank_order("postings"), "\t").alias(
        "postings"
    )
    if not 0 < k <= ENTRIES_PER_CHUNK:
        chunk_id = integer_divide("rank", F.lit(ENTRIES_PER_CHUNK)).alias("piece")
        n_bytes = F.sum(F.octet_length("postings") + 1).over(Window.partitionBy("term"))
        error_suffix = F.lit(
            ": too many postings for one line; build-full-index writes them in blocks"
        )
        size_check = F.when(
            n_bytes > LONGEST_LINE, F.raise_error(F.concat("term", error_suffix))
        )
        chunks = (
            line_parts.groupBy("term", chunk_id)
            .agg(concatenated)
            .withColumnRenamed("piece", "rank")
        )
        line_parts = chunks.withColumn(
            "postings", size_check.otherwise(F.col("postings"))
        )
    return line_parts.groupBy("term").agg(concatenated)


def build_posting_blocks(forward_index: DataFrame, block_size: int = 1000) -> DataFrame:
    """Split each term's full posting list, by descending tf, into numbered blocks of ``block_size``."""
    ranked_postings = with_running_totals(
        postings(forward_index).select("term", "line_id", "freq", "tf"),
        keys=["term"],
        order=[F.col("tf").desc(), "line_id"],
        running={"rank": F.lit(1)},
        overall={"df": F.lit(1)},
    )
    block_no = integer_divide(F.col("rank") - 1, F.lit(block_size)).cast("int")
    return ranked_postings.groupBy("term", block_no.alias("block_no"), "df").agg(
        collect_in_rank_order(F.struct("line_id", "freq", "tf")).alias("postings")
    )


def extract_keywords(corpus: Corpus, k: int = 10) -> DataFrame:
    """Return each document's top ``k`` terms by tf-idf, considering only positive weights."""
    weights = build_weighted_postings(corpus).select("line_id", "term", "tfidf")
    top_terms = top_per_group(
        weights, ["line_id"], [F.round("tfidf", 9).desc(), "term"], k
    )
    return top_terms.select("line_id", "rank", "term", "tfidf")


def explode_terms(
    documents: DataFrame, analyzer: Analyzer = STANDARD_ANALYZER
) -> DataFrame:
    """Return one row per term occurrence: 1-based ``pos``, ``term``, ``next_term`` and ``n_terms``.

    Filtered tokens leave no position gaps. ``next_term`` is null at the end of a document.
    """
    tokenized = documents.withColumn(
        "terms", evaluate_once(analyzer.terms("text"))
    ).withColumns(
        {"n_terms": F.size("terms"), "following": F.slice("terms", 2, F.size("terms"))}
    )
    term_pairs = tokenized.select(
        "*", F.posexplode(F.arrays_zip("terms", "following")).alias("i", "pair")
    )
    return term_pairs.select(
        *documents.drop("text").columns,
        (F.col("i") + 1).alias("pos"),
        F.col("pair.terms").alias("term"),
        F.col("pair.following").alias("next_term"),
        "n_terms",
    )


def count_bigrams(
    documents: DataFrame, analyzer: Analyzer = STANDARD_ANALYZER
) -> DataFrame:
    """Count the occurrences ``n`` of each (``term``, ``next_term``) bigram."""
    bigrams = explode_terms(documents, analyzer).filter(F.col("next_term").isNotNull())
    return bigrams.groupBy("term", "next_term").agg(F.count("*").alias("n"))


def next_term_probabilities(
    documents: DataFrame, analyzer: Analyzer = STANDARD_ANALYZER
) -> DataFrame:
    """Return bigram counts with ``share``, the probability of ``next_term`` given ``term``."""
    bigram_counts = with_group_totals(
        count_bigrams(documents, analyzer), ["term"], n_all=F.sum("n")
    )
    return bigram_counts.select(
        "term", "next_term", "n", (F.col("n") / F.col("n_all")).alias("share")
    )
