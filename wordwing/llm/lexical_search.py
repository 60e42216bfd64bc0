"""Exact BM25 ranking of a corpus for a table of queries, scoring identical term bags only once.

A document's score depends only on its length norm and its *bag*, the frequencies of its terms that
occur in some query. Documents with the same norm and bag form an equivalence class, which is scored
once and whose members are ranked by id. Duplicates, and texts that differ only in non-query terms,
add no scoring cost.

Queries are split into blocks of bounded size, and each block is scored against all classes. Blocks
share classes as long as their combined vocabulary stays within a size limit, so texts are tokenized
once and bags shuffled once for the whole group. Each task emits only the top k classes per query.

A term is a run of ASCII letters, ASCII digits and non-ASCII characters, with A to Z lowercased.
A null text has no terms, and a very long text is loaded whole in one task. Documents and queries
are deduplicated by ``deduplicate_by_id``, other columns are ignored, and empty input gives no rows.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordwing.functions.arrays import rank_within_groups
from wordwing.functions.numeric import integer_divide
from wordwing.llm import tokens
from wordwing.llm.corpus import document_texts, deduplicate_by_id, sanitized_text
from wordwing.llm.tokens import Tokens
from wordwing.plans.ordering import with_running_totals, top_per_group
from wordwing.plans.scratch import materialize, materialize_and_measure
from wordwing.plans.workspace import Workspace, workspace

# Target text size of a query block. A block may exceed it by at most one query.
QUERY_BLOCK_BYTES = 1024 * 1024
# Blocks share classes until their combined vocabulary reaches this size.
VOCABULARY_BYTES = 4 * 1024 * 1024
# Number of (class, query term) pairs that a task scores at a time.
MAX_CELLS_PER_BATCH = 1_000_000

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_TERM_TRANSLATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_HITS_SCHEMA = "query int, score bigint, members array<bigint>"


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25, so that sums are order-independent. Scores are scaled by 10**9."""

    k1_tenths: int = 8
    b_percent: int = 90

    def norm(self, n_terms: Column, n_docs: int, all_terms: int) -> Column:
        """Return the length norm in percent, which is 100 for a document of average length."""
        scaled = n_terms.cast("decimal(12,0)") * (self.b_percent * n_docs)
        return 100 - self.b_percent + integer_divide(scaled, F.lit(all_terms))

    @staticmethod
    def weight(df: Column, n_docs: int) -> Column:
        """Return the inverse document frequency in thousandths."""
        return F.floor(1000 * F.ln((2 * n_docs + 2) / (2 * df + 1)))

    def saturation(self, tf: np.ndarray, norm: np.ndarray) -> np.ndarray:
        """Return the saturation factor for term frequency ``tf``, in millionths."""
        return 1_000_000_000 * tf // (1000 * tf + self.k1_tenths * norm)


def rank_documents(
    docs: DataFrame, queries: DataFrame, k: int = 10, scoring: Bm25 = Bm25()
) -> DataFrame:
    """Return the top ``k`` documents with a positive score for each ``query_id`` and ``text``.

    Returns ``query_id``, ``rank`` (from 1), ``doc_id`` and ``score``. Repeated query terms count
    once, and ties are broken by ascending ``doc_id``. Documents without terms are excluded from the
    document count and the average document length.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    texts, block_results = document_texts(docs), []
    with workspace(docs.sparkSession) as scratch:
        for vocabulary, blocks in _group_blocks_by_vocabulary(
            _split_query_blocks(queries, scratch)
        ):
            block_results += _rank_blocks(texts, vocabulary, blocks, k, scoring)
    return reduce(DataFrame.union, block_results)


def split_terms(texts: pa.Array) -> Tokens:
    """Tokenize texts into terms. The texts must not be null."""
    normalised = [
        text.translate(_TERM_TRANSLATION_TABLE)
        for text in tokens.to_python_strings(texts.cast(pa.large_binary()))
    ]
    return tokens.split_words(pa.array(normalised, pa.binary()).view(pa.string()))


def bag_classes(bags: DataFrame, k: int) -> DataFrame:
    """Group by ``norm``, ``terms`` and ``tfs``, keeping the ``k`` lowest ids as ``members``.

    Rows are compared by hash first and then by the bag itself, so hash collisions never merge
    classes. Members with higher ids cannot reach any top k and are dropped before the shuffle.
    """
    bag_columns = ["norm", "terms", "tfs"]
    hashed = bags.withColumn("hash", F.xxhash64(*bag_columns))
    classes = top_per_group(hashed, ["hash", *bag_columns], ["doc_id"], k).groupBy(
        "hash", *bag_columns
    )
    return classes.agg(F.sort_array(F.collect_list("doc_id")).alias("members")).drop(
        "hash"
    )


def _split_query_blocks(queries: DataFrame, scratch: Workspace) -> list[DataFrame]:
    """Split the queries into blocks small enough to collect to the driver one at a time."""
    row_bytes = F.octet_length("text") + 16
    unique_queries = deduplicate_by_id(
        queries.select("query_id", sanitized_text()), "query_id"
    )
    unique_queries, stats = materialize_and_measure(
        unique_queries, size=F.sum(row_bytes)
    )
    if stats["size"] <= QUERY_BLOCK_BYTES:
        return [unique_queries]
    with_offsets = scratch.save(
        with_running_totals(unique_queries, [], ["query_id"], {"end": row_bytes})
    )
    block_ids = with_offsets.select(
        integer_divide(F.col("end") - 1, F.lit(QUERY_BLOCK_BYTES))
    ).distinct()
    starts = sorted(block_id * QUERY_BLOCK_BYTES for (block_id,) in block_ids.collect())
    return [
        with_offsets.filter(F.col("end").between(n + 1, n + QUERY_BLOCK_BYTES))
        for n in starts
    ]


def _group_blocks_by_vocabulary(
    blocks: list[DataFrame],
) -> Iterator[tuple[pa.Array, list[DataFrame]]]:
    """Yield groups of consecutive blocks, each with the combined vocabulary of its queries."""
    seen_terms, group = [], []
    for block in blocks:
        terms = split_terms(block.toArrow()["text"].combine_chunks()).vocabulary
        vocabulary = pa.concat_arrays([*seen_terms, terms]).unique()
        seen_terms, group = [vocabulary], [*group, block]
        if vocabulary.nbytes >= VOCABULARY_BYTES or block is blocks[-1]:
            yield vocabulary, group
            seen_terms, group = [], []


def _rank_blocks(
    texts: DataFrame,
    vocabulary: pa.Array,
    blocks: list[DataFrame],
    k: int,
    scoring: Bm25,
) -> list[DataFrame]:
    """Return the ranked hits for each query block, using a single pass over the texts."""
    spark = texts.sparkSession
    schema = "doc_id bigint, n_terms bigint, terms array<int>, tfs array<int>"
    with workspace(spark) as scratch:
        bags, corpus_stats = scratch.save_and_measure(
            texts.mapInArrow(partial(_build_term_bags, vocabulary=vocabulary), schema),
            n_docs=F.count_if(F.col("n_terms") > 0),
            all_terms=F.sum("n_terms"),
        )
        weights = _compute_term_weights(bags, len(vocabulary), corpus_stats["n_docs"])
        norm = scoring.norm(F.col("n_terms"), **corpus_stats).alias("norm")
        non_empty_bags = bags.filter(F.size("terms") > 0)
        classes = bag_classes(non_empty_bags.select("doc_id", norm, "terms", "tfs"), k)
        classes = scratch.save(classes) if len(blocks) > 1 else classes
        query_blocks = (
            _QueryBlock(block.toArrow(), vocabulary, weights, scoring)
            for block in blocks
        )
        return [_expand_ranked_hits(classes, queries, k) for queries in query_blocks]


class _QueryBlock:
    """A block of queries prepared for scoring bags whose term ids index a shared vocabulary."""

    def __init__(
        self, rows: pa.Table, vocabulary: pa.Array, weights: np.ndarray, scoring: Bm25
    ):
        self.ids, self.scoring = rows["query_id"], scoring
        self.asked, _ = _count_terms(split_terms(rows["text"].combine_chunks()))
        self.own_number = (
            pc.index_in(vocabulary, self.asked.vocabulary).fill_null(-1).to_numpy()
        )
        self.weights = weights[
            pc.index_in(self.asked.vocabulary, vocabulary).to_numpy()
        ]

    def scores(self, classes: pa.RecordBatch) -> np.ndarray:
        """Return the score matrix, with one row per query and one column per class."""
        query_terms = self.asked
        term_ids = self.own_number[classes["terms"].flatten().to_numpy()]
        class_rows = np.repeat(
            np.arange(len(classes)), classes["terms"].value_lengths().to_numpy()
        )
        tfs = classes["tfs"].flatten().to_numpy().astype(np.int64)
        in_block = term_ids >= 0
        class_rows = class_rows[in_block]
        term_ids = term_ids[in_block]
        tfs = tfs[in_block]
        impacts = np.zeros((len(classes), len(self.weights)), np.int64)
        norms = classes["norm"].to_numpy()[class_rows]
        impacts[class_rows, term_ids] = self.weights[
            term_ids
        ] * self.scoring.saturation(tfs, norms)
        scores = np.zeros((len(self.ids), len(classes)), np.int64)
        has_terms = query_terms.lengths > 0
        query_impacts = impacts.take(query_terms.values, axis=1)
        scores[has_terms] = np.add.reduceat(
            query_impacts, query_terms.offsets[:-1][has_terms], axis=1
        ).T
        return scores


def _expand_ranked_hits(classes: DataFrame, queries: _QueryBlock, k: int) -> DataFrame:
    """Explode the top classes into their member documents and keep the top ``k`` per query."""
    class_hits = classes.mapInArrow(
        partial(_top_k_classes, queries=queries, k=k), _HITS_SCHEMA
    )
    doc_hits = class_hits.select("query", F.explode("members").alias("doc_id"), "score")
    top_hits = top_per_group(doc_hits, ["query"], [F.col("score").desc(), "doc_id"], k)
    id_lookup = pa.table(
        {"query": np.arange(len(queries.ids)), "query_id": queries.ids}
    )
    with_query_ids = top_hits.join(
        F.broadcast(classes.sparkSession.createDataFrame(id_lookup)), "query"
    )
    return materialize(
        with_query_ids.select("query_id", F.col("rank").cast("int"), "doc_id", "score")
    )


def _count_terms(
    terms: Tokens, vocabulary: pa.Array | None = None
) -> tuple[Tokens, np.ndarray]:
    """Return each text's distinct terms in vocabulary order, and their frequencies.

    If ``vocabulary`` is given, out-of-vocabulary terms are dropped.
    """
    vocabulary = terms.vocabulary if vocabulary is None else vocabulary
    term_ids = (
        pc.index_in(terms.vocabulary, vocabulary).fill_null(-1).to_numpy()[terms.values]
    )
    pairs, counts = np.unique(
        (terms.owners << 32 | term_ids)[term_ids >= 0], return_counts=True
    )
    offsets = np.searchsorted(pairs >> 32, np.arange(len(terms.offsets)))
    return Tokens(pairs.astype(np.int32), offsets, vocabulary), counts.astype(np.int32)


def _build_term_bags(
    batches: Iterator[pa.RecordBatch], vocabulary: pa.Array
) -> Iterator[pa.RecordBatch]:
    for block in tokens.iter_text_blocks(batches):
        terms = split_terms(block["text"])
        bag_terms, tfs = _count_terms(terms, vocabulary)
        list_arrays = [
            tokens.to_list_array(values, bag_terms.offsets[:-1])
            for values in (bag_terms.values, tfs)
        ]
        columns = [block["doc_id"], terms.lengths, *list_arrays]
        yield pa.record_batch(columns, ["doc_id", "n_terms", "terms", "tfs"])


def _compute_term_weights(bags: DataFrame, n_terms: int, n_docs: int) -> np.ndarray:
    """Compute the IDF weight of each query term from the bags of all documents."""
    by_term = bags.select(F.explode("terms").alias("term")).groupBy("term")
    idf_table = by_term.agg(Bm25.weight(F.count("*"), n_docs).alias("weight")).toArrow()
    weights = np.zeros(n_terms, np.int64)
    weights[idf_table["term"].to_numpy()] = idf_table["weight"].to_numpy()
    return weights


def _top_k_classes(
    batches: Iterator[pa.RecordBatch], queries: _QueryBlock, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's top ``k`` classes per query, pruning when hits average over ``2 * k``."""
    n_queries = len(queries.ids)
    query_terms = queries.asked
    hits = []
    n_hits = 0
    thresholds = np.ones(n_queries, np.int64)
    chunk_size = (
        MAX_CELLS_PER_BATCH // (len(query_terms.values) + len(query_terms.offsets)) + 1
    )
    for batch in batches:
        for classes in (
            batch.slice(start, chunk_size) for start in range(0, len(batch), chunk_size)
        ):
            scores = queries.scores(classes)
            query_idx, class_idx = np.nonzero(scores >= thresholds[:, None])
            if len(query_idx):
                columns = [
                    query_idx.astype(np.int32),
                    scores[query_idx, class_idx],
                    classes["members"].take(class_idx),
                ]
                hits.append(pa.table(columns, ["query", "score", "members"]))
            if (n_hits := n_hits + len(query_idx)) > 2 * k * n_queries:
                top_hits, kth_hits = _prune_to_top_k(pa.concat_tables(hits), k)
                hits, n_hits = [top_hits], len(top_hits)
                thresholds[kth_hits["query"].to_numpy()] = kth_hits["score"].to_numpy()
    if hits:
        yield from _prune_to_top_k(pa.concat_tables(hits), k)[0].to_batches()


def _prune_to_top_k(hits: pa.Table, k: int) -> tuple[pa.Table, pa.Table]:
    """Return each query's top ``k`` hits and its k-th hit, ranked by score, then first member."""
    first_member = pc.list_element(hits["members"], 0).to_numpy()
    ranks = rank_within_groups(
        hits["query"].to_numpy(), -hits["score"].to_numpy(), first_member
    )
    return hits.filter(ranks < k), hits.filter(ranks == k - 1)
