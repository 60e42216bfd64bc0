"""An incremental index that supports inserts, updates and deletes without retokenizing old text.

It consists of three keyed tables. ``documents`` is the forward index, clustered by ID, with a
tombstone row for each deleted document. ``postings`` stores all postings in blocks bucketed by
term. Small edit batches read only the affected documents and term buckets; bulk edits are merged
into the buckets in one pass. ``terms`` stores each term's ``df`` and top documents.

Both derived tables record the document count and the version of ``documents`` they reflect. A
reader needs only one of them, so it sees either the old index or the new one. If a run fails
between writes, the next run brings the tables back in sync.
"""

import logging
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordwing.functions.numeric import zero_if_null, sum_or_zero
from wordwing.functions.text import STANDARD_ANALYZER, Analyzer
from wordwing.operators import block_max, index, posting_blocks, search, term_lists
from wordwing.plans import limits
from wordwing.plans.ordering import latest_per_key
from wordwing.plans.scratch import materialize, materialize_and_measure
from wordwing.plans.skew import anti_join, lookup_join, materialize_and_check_size
from wordwing.plans.workspace import workspace
from wordwing.sources.documents import read_documents
from wordwing.sources.keyed_table import KeyedTable
from wordwing.sources.layouts import Bucketed, Clustered
from wordwing.sources.tables import create_single_column_df, read_with_schema

log = logging.getLogger(__name__)

# Editing this fraction of the documents affects most blocks, and so most rows of common terms.
BULK_EDIT_FRACTION = 2 / posting_blocks.DOCS_PER_BLOCK
# A range partition with less text than this does not justify its own task, file and block.
MIN_RANGE_BYTES = 64 * 1024


class IndexTables(NamedTuple):
    """The tables that make up an index."""

    documents: KeyedTable
    postings: KeyedTable
    terms: KeyedTable


class _ChangeSet(NamedTuple):
    """The documents removed and added by edits, with the resulting deltas in ``_size`` metrics."""

    removed: DataFrame
    added: DataFrame
    n_touched: int
    growth: dict[str, int]

    def are_wide(self, n_docs: int) -> bool:
        """Check whether the edits affect enough of the index to favor a single-pass rewrite."""
        return self.n_touched >= BULK_EDIT_FRACTION * n_docs


def open_tables(spark: SparkSession, index_path: str) -> IndexTables:
    """Open the index tables at ``index_path``. They do not need to exist yet."""
    return IndexTables(
        KeyedTable(spark, f"{index_path}/documents", ["doc_key"]),
        KeyedTable(spark, f"{index_path}/postings", posting_blocks.BLOCK_KEY),
        KeyedTable(spark, f"{index_path}/terms", ["term"]),
    )


class Snapshot:
    """One version of a stored index (the latest by default), isolated from later writes."""

    def __init__(self, spark: SparkSession, index_path: str, version: int = 0):
        self._documents, self._postings, _ = open_tables(spark, index_path)
        self._commit = self._postings.existing_commit()
        if not 0 <= version <= self._commit.version:
            raise ValueError(
                f"the index has versions 1 to {self._commit.version}, not {version}"
            )
        if version:
            self._commit = self._postings.commit(version)
        self.version, notes = self._commit.version, self._commit.notes
        self.n_docs = notes["n_docs"]
        self.n_postings = notes["n_postings"]
        self.analyzer = Analyzer.from_json(notes["analyzer"])

    def documents(self, doc_keys: DataFrame | None = None) -> DataFrame:
        """Read the forward index with document numbers, optionally filtered to ``doc_keys``."""
        return _active_documents(
            self._documents.read(self._commit.notes["reflects"], matching=doc_keys)
        )

    def blocks(self, terms: DataFrame | None = None) -> DataFrame:
        """Read the posting blocks, optionally filtered to ``terms``."""
        return self._postings.read(self.version, matching=terms)

    def dictionary(self, terms: DataFrame) -> DataFrame:
        """Return the ``df`` of each given term in the index, without reading posting entries."""
        return self.blocks(terms).groupBy("term").agg(F.sum("df").alias("df"))

    def terms_of(self, phrases: DataFrame) -> DataFrame:
        """Tokenize phrases into one row per ``term``, with the phrase digest as ``search``."""
        return materialize(
            search.phrase_terms(phrases, self.analyzer).toDF("search", "term")
        )

    def best_documents(self, query_terms: DataFrame, k: int) -> DataFrame:
        """Return the top-k hits from ``block_max.best_documents`` and log the skipped block count."""
        blocks = self.blocks(query_terms.select("term"))
        with workspace(query_terms.sparkSession) as scratch:
            # The search scans the blocks several times, so save them to merge edits only once.
            blocks = scratch.save(blocks) if self._commit.changes else blocks
            ranking = block_max.best_documents(blocks, self.n_docs, query_terms, k)
        log.info(
            "skipped %d of %d blocks of postings", ranking.n_skipped, ranking.n_blocks
        )
        return ranking.hits


def create_index(
    spark: SparkSession,
    input_path: str,
    index_path: str,
    analyzer: Analyzer = STANDARD_ANALYZER,
    postings_only: bool = False,
) -> DataFrame:
    """Build an editable index from a document dump, overwriting any existing index.

    The analyzer settings are stored with the index and used to tokenize edits and queries.
    For an index that only serves searches, set ``postings_only`` to skip maintaining each term's
    top documents.
    """
    tables = open_tables(spark, index_path)
    documents = _partition_by_id_range(
        read_documents(spark, input_path, numbered=False)
    ).select(
        "doc_key",
        F.lit(None)
        .cast("struct<edited_at: timestamp_ntz, edit_id: bigint>")
        .alias("edit"),
        F.lit(False).alias("deleted"),
        "text",
    )
    forward_index, metrics = materialize_and_measure(
        posting_blocks.assign_doc_numbers(
            index.build_forward_index(documents, analyzer)
        ),
        last_no=F.max("doc_no"),
    )
    settings = {"analyzer": analyzer.to_json(), "postings_only": postings_only}
    tables.documents.replace_ranged(
        forward_index, Clustered(rows_per_group=4096), **settings, **metrics
    )
    sync_derived_tables(tables, forward_index)
    return read_index(spark, index_path)


def apply_edits(spark: SparkSession, edits_path: str, index_path: str) -> DataFrame:
    """Merge a table of edits into a stored index. The result is equivalent to a full rebuild."""
    merge_edits(read_with_schema(spark, edits_path, "doc_edits"), index_path)
    return read_index(spark, index_path)


def merge_edits(edits: DataFrame, index_path: str) -> None:
    """Upsert edits into a stored index, keeping the latest edit per document across all runs."""
    tables = open_tables(edits.sparkSession, index_path)
    doc_versions = edits.select(
        "doc_key",
        F.struct("edited_at", "edit_id").alias("edit"),
        F.col("body").isNull().alias("deleted"),
        F.col("body").alias("text"),
    )
    existing_docs = tables.documents.read(matching=edits.select("doc_key"))
    applied_edits = existing_docs.filter("edit is not null").select(
        "doc_key", F.col("edit").alias("applied")
    )
    new_edits = (
        latest_per_key(doc_versions, ["doc_key"], by=["edit"])
        .join(applied_edits, "doc_key", "left")
        .filter(F.col("applied").isNull() | (F.col("edit") > F.col("applied")))
    )
    notes = tables.documents.notes()
    forward_index = index.build_forward_index(
        new_edits, Analyzer.from_json(notes["analyzer"])
    )
    changed_docs, metrics = materialize_and_measure(
        posting_blocks.assign_doc_numbers(forward_index, notes["last_no"]),
        n=F.count("*"),
        last=F.max("doc_no"),
    )
    if metrics["n"]:
        tables.documents.upsert(changed_docs, last_no=metrics["last"])
    sync_derived_tables(tables)


def read_index(spark: SparkSession, index_path: str) -> DataFrame:
    """Return every term with its ``df``, ``idf`` and top document IDs (``top_keys``)."""
    documents, postings, terms = open_tables(spark, index_path)
    if documents.notes().get("postings_only") or not terms.exists():
        commit = postings.existing_commit()
        top_lists = build_top_term_lists(
            posting_blocks.postings(postings.read(commit.version))
        )
    else:
        commit = terms.existing_commit()
        top_lists = terms.read(commit.version).filter(F.col("df") > 0)
    idf = index.idf(commit.notes["n_docs"])
    top_keys = term_lists.top_entry_values("doc_key")
    return top_lists.select("term", "df", idf.alias("idf"), top_keys.alias("top_keys"))


def read_postings(
    spark: SparkSession, index_path: str, terms: tuple[str, ...]
) -> DataFrame:
    """Return all postings (document and tf) for the given terms, reading only their buckets."""
    blocks = open_tables(spark, index_path).postings.read(
        matching=create_single_column_df(spark, "term", terms)
    )
    return posting_blocks.postings(blocks)


def rank_searches(
    spark: SparkSession,
    index_path: str,
    searches_path: str,
    n_results: int = 20,
    version: int = 0,
) -> DataFrame:
    """Return the exact top documents for each logged search, using the index's full postings.

    A document's score is the sum of tf * idf over the distinct query terms it contains. Scores
    equal to nine decimal places are ordered by document ID. The number of skipped blocks is logged.
    A nonzero ``version`` searches that historical snapshot of the index.
    """
    snapshot = Snapshot(spark, index_path, version)

    def rank_phrases(phrases: DataFrame) -> DataFrame:
        hits = snapshot.best_documents(snapshot.terms_of(phrases), n_results)
        return hits.withColumnRenamed("search", "digest")

    return search.run_per_distinct_phrase(
        read_with_schema(spark, searches_path, "searches"), rank_phrases, "inner"
    )


def search_edited_dump(
    spark: SparkSession,
    input_path: str,
    edits_path: str,
    searches_path: str,
    index_path: str,
    n_results: int = 20,
) -> DataFrame:
    """Build a full index from a dump, merge the edits into it, and rank results for each search."""
    create_index(spark, input_path, index_path, postings_only=True)
    merge_edits(read_with_schema(spark, edits_path, "doc_edits"), index_path)
    return rank_searches(spark, index_path, searches_path, n_results)


def sync_derived_tables(tables: IndexTables, numbered: DataFrame | None = None) -> None:
    """Sync the derived tables with ``documents``, updating only the rows affected by edits.

    A caller that has just numbered and stored all documents can pass them as ``numbered`` to
    avoid a shuffle.
    """
    documents, postings, terms = tables
    commit = documents.existing_commit()
    get_changes_since = cache(partial(_get_changes_since, documents))
    steps = [
        (postings, partial(_rebuild_postings, numbered=numbered), _update_postings)
    ]
    if not commit.notes["postings_only"]:
        steps.append((terms, _rebuild_term_lists, _update_term_lists))
    for table, rebuild, update in steps:
        metadata = table.notes()
        if metadata.get("reflects") == commit.version:
            continue
        if changes := get_changes_since(metadata.get("reflects", 0)):
            counts = {
                name: metadata[name] + delta for name, delta in changes.growth.items()
            }
            update(tables, changes, reflects=commit.version, **counts)
        else:
            rebuild(tables, reflects=commit.version, analyzer=commit.notes["analyzer"])


def _partition_by_id_range(documents: DataFrame) -> DataFrame:
    """Range-partition documents by ID so that one task can sort each partition.

    The raw text is shuffled because it is smaller than its term counts.
    """
    texts = documents.select("doc_key", "text")
    n_bytes = texts.agg(
        sum_or_zero(F.octet_length("doc_key") + F.octet_length("text"))
    ).first()[0]
    n_tasks = limits.task_count_for_bytes(texts.sparkSession, n_bytes)
    return Clustered.ranged(
        texts, ["doc_key"], min(n_tasks, n_bytes // MIN_RANGE_BYTES + 1)
    )


def _get_changes_since(documents: KeyedTable, version: int) -> _ChangeSet | None:
    """Return the changes made after ``version``, or ``None`` if a new dump was loaded since."""
    upserted_docs = documents.rows_upserted_since(version)
    if upserted_docs is None:
        return None
    previous_docs = _active_documents(
        documents.read(version, matching=upserted_docs.select("doc_key"))
    )
    changed_docs, deltas = materialize_and_measure(
        previous_docs.withColumn("sign", F.lit(-1)).union(
            _active_documents(upserted_docs).withColumn("sign", F.lit(1))
        ),
        n_touched=F.count("*"),
        **_size(F.col("sign")),
    )
    n_touched = deltas.pop("n_touched")
    return _ChangeSet(
        changed_docs.filter("sign < 0"),
        changed_docs.filter("sign > 0"),
        n_touched,
        deltas,
    )


def _rebuild_postings(tables: IndexTables, numbered: DataFrame | None, **notes) -> None:
    active_docs = _active_documents(
        tables.documents.read() if numbered is None else numbered
    )
    build_blocks = (
        posting_blocks.build if numbered is None else posting_blocks.build_in_place
    )
    counts = active_docs.agg(
        *(total.alias(name) for name, total in _size(F.lit(1)).items())
    ).first()
    layout = Bucketed.for_entries(active_docs.sparkSession, counts.n_postings)
    tables.postings.replace(
        build_blocks(active_docs), layout, **counts.asDict(), **notes
    )


def _update_postings(tables: IndexTables, edited: _ChangeSet, **notes) -> None:
    """Apply a change set to the postings table.

    Added documents get new blocks, so only removals modify existing rows. The table is rebucketed
    first if it needs at least twice its current bucket count. Bulk edits are merged into the
    existing buckets directly, because looking up rows by key would shuffle the whole index.
    """
    target_layout = Bucketed.for_entries(edited.added.sparkSession, notes["n_postings"])
    if target_layout.n_buckets >= 2 * tables.postings.commit().layout["n_buckets"]:
        tables.postings.rearrange(target_layout)
    added_blocks = posting_blocks.build(edited.added)
    removed_by_block, can_broadcast, _ = materialize_and_check_size(
        posting_blocks.group_by_block(edited.removed)
    )
    drop_removed = partial(
        posting_blocks.without,
        gone=removed_by_block.hint("broadcast" if can_broadcast else "merge"),
    )
    if can_broadcast and edited.are_wide(notes["n_docs"]):
        tables.postings.rewrite(
            lambda blocks: drop_removed(blocks).filter("df > 0"), added_blocks, **notes
        )
        return
    affected_blocks = tables.postings.read(
        matching=posting_blocks.get_block_keys(edited.removed)
    )
    updated_blocks = materialize(drop_removed(affected_blocks))
    upserts = updated_blocks.filter("df > 0").union(added_blocks)
    tables.postings.upsert(upserts, deleted=updated_blocks.filter("df = 0"), **notes)


def _rebuild_term_lists(tables: IndexTables, **notes) -> None:
    """Rebuild the terms table, sorting only postings that meet their term's top-k tf threshold."""
    blocks = tables.postings.read()
    totals = materialize(
        posting_blocks.term_totals(blocks, term_lists.MAX_ENTRIES_PER_TERM)
    )
    thresholds = totals.dropna(subset="kth_tf").select("term", "n_blocks", "kth_tf")
    candidates = (
        lookup_join(blocks, thresholds, ["term"], "left", counted_in="n_blocks")
        .select("term", "kth_tf", F.inline("entries"))
        .filter(F.col("tf") >= zero_if_null("kth_tf"))
    )
    top_lists = build_top_term_lists(candidates, totals.select("term", "df"))
    tables.terms.replace(top_lists, **tables.postings.notes() | notes)


def _update_term_lists(tables: IndexTables, edited: _ChangeSet, **notes) -> None:
    """Update the terms table, recomputing from postings any list that lost too many documents."""
    affected_terms = posting_blocks.get_block_keys(
        edited.removed.union(edited.added)
    ).select("term")
    removed, added = (
        build_top_term_lists(index.postings(docs))
        for docs in (edited.removed, edited.added)
    )
    updated_lists, metrics = materialize_and_measure(
        term_lists.update_term_lists(
            tables.terms.read(matching=affected_terms), removed, added
        ),
        unsure=F.count_if("unsure"),
    )
    upserts = updated_lists.filter(~F.col("unsure")).drop("unsure")
    if metrics["unsure"]:
        blocks = tables.postings.read(
            matching=updated_lists.filter("unsure").select("term")
        )
        upserts = upserts.unionByName(
            build_top_term_lists(posting_blocks.postings(blocks))
        )
    if edited.are_wide(notes["n_docs"]):
        tables.terms.rewrite(
            partial(anti_join, unwanted=updated_lists.select("term")), upserts, **notes
        )
    else:
        tables.terms.upsert(upserts, **notes)


def _size(sign: Column) -> dict[str, Column]:
    return {
        "n_docs": sum_or_zero(sign),
        "n_postings": sum_or_zero(sign * F.size("counts.freq")),
    }


def _active_documents(documents: DataFrame) -> DataFrame:
    return documents.filter(~F.col("deleted")).select("doc_no", "doc_key", "counts")


def build_top_term_lists(
    postings: DataFrame, doc_freqs: DataFrame | None = None
) -> DataFrame:
    return term_lists.build(postings, ["doc_key"], doc_freqs)
