"""Match wildcard patterns against a vocabulary using a character n-gram index.

A pattern must match the entire term. ``*`` matches any number of code points and ``?`` exactly one;
all other characters are literals. Terms are lowercase, so patterns should be too.

Terms are padded with boundary markers and indexed by trigrams, by shorter n-grams for patterns like
``*q?``, and by longer ones, whose posting lists stay short as the vocabulary grows. A pattern is
only tested against the posting list of its rarest n-gram, so leading wildcards cost nothing extra.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordwing.functions.numeric import zero_if_null
from wordwing.operators import bitmaps
from wordwing.operators.bitmaps import TermReader
from wordwing.plans.scratch import materialize
from wordwing.plans.skew import (
    fan_out_join,
    ensure_min_partitions,
    count_rows_per_key,
    lookup_join,
)

GRAM_WIDTHS = (1, 2, 3, 5)
_WILDCARD_PATTERN = r"[*?]+"

# Returns the ``build_ngram_index`` rows for a DataFrame of ``gram``s, scanning as little as possible.
GramReader = Callable[[DataFrame], DataFrame]


def build_ngram_index(terms: DataFrame) -> DataFrame:
    """Build the index: one row per ``term`` and distinct ``gram``, with the term's ``df``."""
    partitioned = ensure_min_partitions(materialize(terms), "term")
    widths = F.explode(F.lit(list(GRAM_WIDTHS)))
    return _explode_ngrams(
        partitioned.withColumns(
            {"piece": _add_boundary_markers("term"), "width": widths}
        )
    )


def find_candidate_terms(patterns: DataFrame, read_grams: GramReader) -> DataFrame:
    """Pair each distinct ``pattern`` with the terms that contain its rarest n-gram.

    Unigrams and bigrams have long posting lists, so they are read only if a pattern has no longer
    n-gram.
    """
    literals = F.split(_add_boundary_markers("pattern"), _WILDCARD_PATTERN)
    min_length = F.least(F.array_max(F.transform(literals, F.length)), F.lit(3))
    segments = _distinct_patterns(patterns).select(
        "pattern", F.explode(literals).alias("piece")
    )
    valid_widths = F.filter(
        F.lit(list(GRAM_WIDTHS)), lambda width: width <= F.length("piece")
    )
    selective_segments = segments.filter(F.length("piece") >= min_length).withColumn(
        "width", F.array_max(valid_widths)
    )
    pattern_grams = materialize(_explode_ngrams(selective_segments))
    postings = read_grams(pattern_grams.select("gram"))
    gram_counts = lookup_join(
        pattern_grams, count_rows_per_key(postings, ["gram"]), ["gram"], "left"
    )
    rarest_gram = F.min(F.struct(zero_if_null("n_rows"), "gram"))["gram"].alias("gram")
    compiled_patterns = (
        gram_counts.groupBy("pattern")
        .agg(rarest_gram)
        .withColumn("test", _compile_pattern(F.col("pattern")))
    )
    return fan_out_join(postings, compiled_patterns, ["gram"]).drop("gram")


def find_matching_terms(patterns: DataFrame, read_grams: GramReader) -> DataFrame:
    """Return each distinct ``pattern`` with every matching ``term`` and that term's ``df``."""
    term, matcher = F.col("term"), F.col("test")
    affixes_match = term.startswith(matcher["head"]) & term.endswith(matcher["tail"])
    is_match = (
        affixes_match
        & term.contains(matcher["longest"])
        & F.rlike(term, matcher["regex"])
    )
    return (
        find_candidate_terms(patterns, read_grams)
        .filter(is_match)
        .select("pattern", "term", "df")
    )


def pattern_reach(
    patterns: DataFrame, read_grams: GramReader, read_terms: TermReader
) -> DataFrame:
    """Count the matching terms (``n_terms``) and documents (``n_docs``) per distinct pattern.

    ``top_term`` is the match with the highest document frequency, with ties broken by byte order,
    or null if nothing matches. Bitmaps are read only for patterns that match multiple terms.
    """
    patterns = materialize(_distinct_patterns(patterns))
    matches = materialize(find_matching_terms(patterns, read_grams))
    top_term = F.min(F.struct((-F.col("df")).alias("minus_df"), "term")).alias("top")
    match_stats = materialize(
        matches.groupBy("pattern").agg(F.count("*").alias("n_terms"), top_term)
    )
    multi_term_patterns = match_stats.filter("n_terms > 1").drop("top")
    multi_term_matches = lookup_join(
        matches, multi_term_patterns, ["pattern"], counted_in="n_terms"
    )
    term_bitmaps = read_terms(multi_term_matches.select("term"))
    pattern_bitmaps = fan_out_join(
        term_bitmaps, multi_term_matches.select("term", "pattern"), ["term"]
    )
    return (
        patterns.join(match_stats.hint("merge"), "pattern", "left")
        .join(
            bitmaps.union_cardinalities(pattern_bitmaps, ["pattern"]).hint("merge"),
            "pattern",
            "left",
        )
        .select(
            "pattern",
            zero_if_null("n_terms").alias("n_terms"),
            F.coalesce("n_docs", -zero_if_null("top.minus_df")).alias("n_docs"),
            F.col("top.term").alias("top_term"),
        )
    )


def _distinct_patterns(patterns: DataFrame) -> DataFrame:
    return patterns.select("pattern").dropna().distinct()


def _add_boundary_markers(col_name: str) -> Column:
    return F.concat(F.lit("^"), col_name, F.lit("$"))


def _explode_ngrams(df: DataFrame) -> DataFrame:
    """Explode ``piece`` into each distinct ``gram`` of length ``width``, dropping both inputs."""
    segment, width = F.col("piece"), F.col("width")
    starts = F.sequence(F.lit(1), F.length(segment) - width + 1)
    grams = F.array_distinct(
        F.transform(starts, lambda start: F.substring(segment, start, width))
    )
    valid_grams = F.when(F.length(segment) >= width, grams)
    return df.withColumn("gram", F.explode(valid_grams)).drop("piece", "width")


def _compile_pattern(pattern: Column) -> Column:
    """Compile a pattern to prefix, suffix and substring prefilters and an exact ``regex``.

    Each segment between two ``*`` wildcards is matched at its first occurrence by an atomic group.
    This loses no matches and prevents catastrophic backtracking on long terms.
    """
    literals = F.split(pattern, _WILDCARD_PATTERN)
    by_length = F.transform(
        literals, lambda literal: F.struct(F.length(literal), literal.alias("piece"))
    )
    escaped = F.regexp_replace(pattern, r"[\p{Punct}&&[^*?]]", r"\\$0")
    parts = F.split(F.translate(escaped, "?", "."), r"\*")
    regex_parts = F.transform(
        parts,
        lambda part, i: F.when(i == 0, part)
        .when(i == F.size(parts) - 1, F.format_string(".*%s", part))
        .otherwise(F.format_string("(?>.*?%s)", part)),
    )
    return F.struct(
        literals[0].alias("head"),
        F.element_at(literals, -1).alias("tail"),
        F.array_max(by_length)["piece"].alias("longest"),
        F.format_string(r"(?s)\A%s\z", F.array_join(regex_parts, "")).alias("regex"),
    )
