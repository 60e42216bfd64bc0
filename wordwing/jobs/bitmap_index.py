"""A persisted bitmap index from terms to documents, for Boolean and wildcard searches.

It consists of two bucketed tables: ``bitmaps``, keyed by term, and ``grams``, the vocabulary keyed
by character n-gram. ``bitmaps`` is written last and records the version of ``grams`` in its commit
metadata, so readers always see a consistent pair.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordwing.functions.text import STANDARD_ANALYZER, Analyzer
from wordwing.operators import bitmaps, boolean_search, wildcards
from wordwing.plans.scratch import materialize_and_measure
from wordwing.sources.documents import read_documents
from wordwing.sources.keyed_table import Commit, KeyedTable
from wordwing.sources.layouts import Bucketed
from wordwing.sources.tables import create_single_column_df


def _open_tables(spark: SparkSession, index_path: str) -> tuple[KeyedTable, KeyedTable]:
    return (
        KeyedTable(spark, f"{index_path}/bitmaps", ["term", "chunk"]),
        KeyedTable(spark, f"{index_path}/grams", ["gram", "term"]),
    )


@dataclass(frozen=True)
class BitmapIndex:
    """A snapshot of a stored index that evaluates DataFrames of queries in batch."""

    by_term: KeyedTable
    by_gram: KeyedTable
    commit: Commit

    @classmethod
    def open(cls, spark: SparkSession, index_path: str) -> "BitmapIndex":
        """Open the latest index version written by ``build_bitmap_index``."""
        by_term, by_gram = _open_tables(spark, index_path)
        return cls(by_term, by_gram, by_term.existing_commit())

    def count_matches(self, queries: DataFrame) -> DataFrame:
        """Return the match count and first and last matching document per ``expression`` row."""
        return boolean_search.count_matches(queries, self._read_terms)

    def list_matches(self, queries: DataFrame) -> DataFrame:
        """Return the ``line_id`` of every matching document per ``expression`` row."""
        return boolean_search.list_matches(queries, self._read_terms)

    def pattern_reach(self, patterns: DataFrame) -> DataFrame:
        """Return the term count, document count and top term per distinct wildcard ``pattern``."""
        return wildcards.pattern_reach(patterns, self._read_grams, self._read_terms)

    def list_terms(self, patterns: DataFrame) -> DataFrame:
        """Return every matching ``term`` and its ``df`` per distinct wildcard ``pattern``."""
        return wildcards.find_matching_terms(patterns, self._read_grams)

    def _read_terms(self, terms: DataFrame) -> DataFrame:
        return self.by_term.read(self.commit.version, matching=terms)

    def _read_grams(self, ngrams: DataFrame) -> DataFrame:
        if "grams" not in self.commit.notes:
            raise ValueError("this index was built without wildcards")
        return self.by_gram.read(self.commit.notes["grams"], matching=ngrams)


def build_bitmap_index(
    spark: SparkSession,
    input_path: str,
    index_path: str,
    analyzer: Analyzer = STANDARD_ANALYZER,
    without_wildcards: bool = False,
) -> DataFrame:
    """Build a bitmap index from a document dump, overwriting any existing index.

    A query then reads only the buckets for its own terms or n-grams. Returns the vocabulary.
    """
    (by_term, by_gram), metadata = _open_tables(spark, index_path), {}
    term_bitmaps, bitmap_metrics = materialize_and_measure(
        bitmaps.build_term_bitmaps(read_documents(spark, input_path), analyzer),
        words=F.sum(F.size("words")),
    )
    if not without_wildcards:
        ngrams = wildcards.build_ngram_index(bitmaps.vocabulary(term_bitmaps))
        ngrams, ngram_metrics = materialize_and_measure(ngrams, rows=F.count("*"))
        by_gram.replace(ngrams, Bucketed.for_entries(spark, ngram_metrics["rows"]))
        metadata["grams"] = by_gram.version()
    by_term.replace(
        term_bitmaps, Bucketed.for_entries(spark, bitmap_metrics["words"]), **metadata
    )
    return bitmaps.vocabulary(by_term.read())


def match_expressions(
    spark: SparkSession,
    index_path: str,
    expressions: tuple[str, ...],
    listing: bool = False,
) -> DataFrame:
    """Count the documents that match expressions such as "cat AND NOT (dog OR owl)".

    With ``listing``, return the line ID of every matching document instead.
    """
    index = BitmapIndex.open(spark, index_path)
    queries = create_single_column_df(spark, "expression", expressions)
    return index.list_matches(queries) if listing else index.count_matches(queries)


def match_wildcards(
    spark: SparkSession,
    index_path: str,
    patterns: tuple[str, ...],
    listing: bool = False,
) -> DataFrame:
    """Count the terms and documents that match patterns such as "*ing" or "c?t*".

    With ``listing``, return every matching term instead.
    """
    index = BitmapIndex.open(spark, index_path)
    queries = create_single_column_df(spark, "pattern", patterns)
    return index.list_terms(queries) if listing else index.pattern_reach(queries)
