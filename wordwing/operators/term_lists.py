"""An incrementally updatable top-20 index with one row per term.

Each row has ``term``, ``df`` and ``best``: the term's top postings as structs that sort best first.
The list is always an exact prefix of the term's full ranking. It keeps a buffer of extra entries
beyond the top 20, so that documents can be removed without rescanning the postings (Yi et al.,
2003).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordwing.functions.numeric import zero_if_null
from wordwing.operators.index import DOCS_PER_TERM
from wordwing.plans.ordering import top_per_group

MAX_ENTRIES_PER_TERM = 2 * DOCS_PER_TERM


def build(
    postings: DataFrame, tie_break: Sequence[str], dfs: DataFrame | None = None
) -> DataFrame:
    """Build term lists from postings. Each entry holds the negated tf and the ``tie_break`` columns.

    If ``dfs`` supplies the document frequency ``df`` of each ``term``, ``postings`` may omit rows
    that rank too low to be listed.
    """
    if dfs is None:
        dfs = postings.groupBy("term").agg(F.count("*").alias("df"))
    top_postings = top_per_group(
        postings, ["term"], [F.col("tf").desc(), *tie_break], MAX_ENTRIES_PER_TERM
    )
    entry = F.struct((-F.col("tf")).alias("minus_tf"), *tie_break)
    term_lists = top_postings.groupBy("term").agg(
        F.sort_array(F.collect_list(entry)).alias("best")
    )
    return dfs.join(term_lists.hint("merge"), "term")


def top_entry_values(column: str) -> Column:
    """Return one field of a term's top entries, excluding the buffer."""
    return F.slice(f"best.{column}", 1, DOCS_PER_TERM)


def _entries_or_empty(column: str) -> Column:
    return F.coalesce(column, F.array())


def _merge_top_entries(one: Column, other: Column) -> Column:
    return F.slice(F.sort_array(F.concat(one, other)), 1, MAX_ENTRIES_PER_TERM)


def extend_term_lists(stored: DataFrame, added: DataFrame) -> DataFrame:
    """Merge the term lists of ``added`` documents with ``stored``, returning only affected terms."""
    return added.join(stored.toDF("term", "old_df", "old_best"), "term", "left").select(
        "term",
        (F.col("df") + zero_if_null("old_df")).alias("df"),
        _merge_top_entries(F.col("best"), _entries_or_empty("old_best")).alias("best"),
    )


def update_term_lists(
    stored: DataFrame, removed: DataFrame, added: DataFrame
) -> DataFrame:
    """Return updated rows for the terms affected by removing and adding whole documents by ``doc_key``.

    If a term has postings beyond its stored list, only entries that rank no lower than the previous
    last entry have a known rank. If too few remain to fill the top 20, the term is flagged
    ``unsure``, and only then do its postings need to be rescanned.
    """
    changed = (
        added.join(removed.toDF("term", "gone_df", "gone_best"), "term", "full")
        .join(stored.toDF("term", "old_df", "old_best"), "term", "left")
        .withColumn("gone_keys", _entries_or_empty("gone_best.doc_key"))
    )
    retained = F.filter(
        _entries_or_empty("old_best"),
        lambda entry: ~F.array_contains("gone_keys", entry.doc_key),
    )
    n_remaining = zero_if_null("old_df") - zero_if_null("gone_df")
    merged = _merge_top_entries(_entries_or_empty("best"), F.col("kept"))
    exact_prefix = F.filter(
        merged, lambda entry: entry <= F.try_element_at("old_best", F.lit(-1))
    )
    updated = changed.withColumn("kept", retained).select(
        "term",
        (n_remaining + zero_if_null("df")).alias("df"),
        F.when(F.size("kept") < n_remaining, exact_prefix)
        .otherwise(merged)
        .alias("best"),
    )
    return updated.withColumn(
        "unsure", F.size("best") < F.least("df", F.lit(DOCS_PER_TERM))
    )
