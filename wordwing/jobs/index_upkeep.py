"""Jobs that compact, verify and repair an editable index from its forward index, without the dump.

Edits leave old blocks sparse and add new ones, so a heavily edited index needs more rows for the
same postings, and searches slow down. A copy or cleanup can also lose a file, which Parquet readers
do not detect. Like edits, these jobs write one at a time, and readers never see a partial write.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordwing.jobs.editable_index import (
    Snapshot,
    build_top_term_lists,
    sync_derived_tables,
    open_tables,
)
from wordwing.operators import posting_blocks
from wordwing.plans.scratch import materialize, materialize_and_measure

log = logging.getLogger(__name__)


def describe_index(spark: SparkSession, index_path: str) -> DataFrame:
    """Return an index's version, size and block ``fill`` ratio, which drops with edits.

    An empty index is reported as full.
    """
    snapshot = Snapshot(spark, index_path)
    block_count = snapshot.documents().agg(F.count_distinct(posting_blocks.block()))
    capacity = F.col("n_blocks") * posting_blocks.DOCS_PER_BLOCK
    stats = spark.range(1).select(
        F.lit(snapshot.version).alias("version"),
        F.lit(snapshot.n_docs).cast("bigint").alias("n_docs"),
        F.lit(snapshot.n_postings).cast("bigint").alias("n_postings"),
        snapshot.blocks().agg(F.count("*")).scalar().alias("n_rows"),
        block_count.scalar().alias("n_blocks"),
    )
    return materialize(stats).withColumn(
        "fill", F.coalesce(F.try_divide("n_docs", capacity), F.lit(1))
    )


def compact_index(
    spark: SparkSession, index_path: str, min_fill: float = 1.0
) -> DataFrame:
    """Repack an index's documents into full blocks if its ``fill`` is below ``min_fill``.

    Documents are clustered by maximum term frequency, regardless of which edit added them, which
    tightens the score bounds of ranked search. Search results do not change. Tombstones are kept,
    so a late-arriving older edit still cannot restore a deleted id. Returns the index statistics.
    """
    tables = open_tables(spark, index_path)
    sync_derived_tables(tables)
    stats = describe_index(spark, index_path)
    if (fill := stats.first().fill) >= min_fill:
        return stats
    log.info("compacting blocks that are %.0f%% full", 100 * fill)
    clustered_docs = tables.documents.read().repartitionByRange(
        F.array_max("counts.freq"), "doc_no"
    )
    forward_index, metrics = materialize_and_measure(
        posting_blocks.assign_doc_numbers(clustered_docs), last_no=F.max("doc_no")
    )
    tables.documents.replace(forward_index, **tables.documents.notes() | metrics)
    sync_derived_tables(tables, forward_index)
    return describe_index(spark, index_path)


def verify_index(spark: SparkSession, index_path: str) -> DataFrame:
    """Return the terms whose postings differ from the forward index; empty if it is consistent.

    Fails if the forward index itself is missing documents, since it is the source of truth.
    """
    snapshot = Snapshot(spark, index_path)
    forward_index = snapshot.documents()
    if (n_docs := forward_index.count()) != snapshot.n_docs:
        raise ValueError(
            f"the index at {index_path} has {n_docs} of its {snapshot.n_docs} documents;"
            " it has to be created anew"
        )
    return posting_blocks.find_inconsistent_terms(snapshot.blocks(), forward_index)


def repair_index(spark: SparkSession, index_path: str) -> DataFrame:
    """Rebuild the postings of inconsistent terms, and return those terms as found before repair.

    Their top-document lists are updated first, so a retry after an interruption still detects them.
    """
    tables = open_tables(spark, index_path)
    sync_derived_tables(tables)
    inconsistent_terms, metrics = materialize_and_measure(
        verify_index(spark, index_path), n=F.count("*")
    )
    if not metrics["n"]:
        return inconsistent_terms
    snapshot = Snapshot(spark, index_path)
    terms = inconsistent_terms.select("term")
    rebuilt_blocks = materialize(
        posting_blocks.build_for_terms(terms, snapshot.documents())
    )
    if not tables.documents.notes()["postings_only"]:
        top_lists = build_top_term_lists(posting_blocks.postings(rebuilt_blocks))
        tables.terms.upsert(
            top_lists, deleted=inconsistent_terms.filter("n_expected = 0")
        )
    key_cols = list(posting_blocks.BLOCK_KEY)
    orphaned_keys = (
        snapshot.blocks(terms)
        .select(key_cols)
        .join(rebuilt_blocks.select(key_cols).hint("merge"), key_cols, "left_anti")
    )
    tables.postings.upsert(rebuilt_blocks, deleted=orphaned_keys)
    return inconsistent_terms
