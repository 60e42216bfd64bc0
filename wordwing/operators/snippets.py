"""Search result snippets: the shortest passage of a document that covers all its matched terms."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordwing.functions.text import STANDARD_ANALYZER, Analyzer
from wordwing.operators.search import explode_search_terms
from wordwing.plans import limits
from wordwing.plans.skew import fan_out_join

# End offset used when a term has no next occurrence.
_OFFSET_SENTINEL = 2**62


def extract_snippets(
    documents: DataFrame,
    saved_searches: DataFrame,
    analyzer: Analyzer = STANDARD_ANALYZER,
) -> DataFrame:
    """Return a ``snippet`` for each saved search and document that matches ``n_found`` of its terms.

    The snippet is the shortest span of the original text with a complete occurrence of each matched
    term; ties go to the earliest. ``start_pos`` is 1-based, in code points. All windows and joins
    operate within a document, so documents are shuffled once and their tokens are not shuffled.
    """
    texts = documents.select("line_id", "text")
    texts = texts.repartition(limits.task_count(documents.sparkSession), "line_id")
    search_terms = explode_search_terms(saved_searches, analyzer).drop("n_terms")
    passages = _with_passage_end(
        fan_out_join(_tokenize_with_offsets(texts, analyzer), search_terms, ["term"])
    )
    length = (F.col("reach") - F.col("start")).alias("length")
    shortest = passages.groupBy("line_id", "saved_id").agg(
        F.count_if("is_first").cast("int").alias("n_found"),
        F.min(F.struct(length, "start")).alias("best"),
    )
    start_pos = (F.col("best.start") + 1).cast("int")
    snippet = F.substring("text", start_pos, F.col("best.length").cast("int"))
    return shortest.join(texts.hint("merge"), "line_id").select(
        "saved_id",
        "line_id",
        "n_found",
        start_pos.alias("start_pos"),
        snippet.alias("snippet"),
    )


def _tokenize_with_offsets(texts: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Return each token as a lowercase ``term``, with its original ``start`` and ``end`` offsets."""
    tokens = F.regexp_extract_all("text", F.lit(analyzer.pattern), 0).alias("token")
    pieces = F.arrays_zip(F.split("text", analyzer.pattern).alias("gap"), tokens)
    tokenized = texts.select(
        "line_id", F.posexplode(pieces).alias("place", "piece")
    ).select(
        "line_id",
        "place",
        F.lower("piece.token").alias("term"),
        F.length("piece.token").alias("length"),
        F.length("piece.gap").alias("gap"),
    )
    running_window = Window.partitionBy("line_id").orderBy("place")
    with_end = tokenized.withColumn(
        "end", F.sum(F.col("gap") + F.col("length")).over(running_window)
    )
    return with_end.select(
        "line_id", "term", (F.col("end") - F.col("length")).alias("start"), "end"
    )


def _with_passage_end(hits: DataFrame) -> DataFrame:
    """Add ``reach``, the end offset of the shortest passage starting at each hit, in a single pass.

    The passage must extend through each term's first hit and, for every hit before its start, the
    next hit of the same term.
    """
    pair_window = Window.partitionBy("line_id", "saved_id")
    term_window = Window.partitionBy("line_id", "saved_id", "term").orderBy("start")
    preceding_window = pair_window.orderBy("start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    full_window = pair_window.orderBy("start").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_next_end = hits.withColumns(
        {
            "is_first": F.lag("end").over(term_window).isNull(),
            "next_end": F.lead("end", default=_OFFSET_SENTINEL).over(term_window),
        }
    )
    max_first_end = F.max(F.when(F.col("is_first"), F.col("end"))).over(full_window)
    return with_next_end.withColumn(
        "reach", F.greatest(max_first_end, F.max("next_end").over(preceding_window))
    )
