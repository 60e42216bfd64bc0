"""Mine closed frequent term sets: those with no superset of equal support.

Itemsets are extended from smaller ones, as in FP-growth, but each is closed immediately and has a
single parent (Uno et al., 2004). Non-closed itemsets are never enumerated, so duplicates of one
long document produce one itemset rather than all of its subsets.

Each iteration counts the support of every candidate extension of all active itemsets. Documents are
partitioned into bitmap shards and the partial counts are summed, so no task holds a term's full
posting list. Iteration stops when no itemset can be extended. Each itemset carries the terms that
are frequent with it; their number is at most the average terms per document over ``min_share``.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordwing.functions.arrays import prefix_sums, batch_slices
from wordwing.functions.text import STANDARD_ANALYZER, Analyzer
from wordwing.operators.bitmaps import bit_mask, word_index
from wordwing.plans import limits
from wordwing.plans.ordering import with_running_totals
from wordwing.plans.scratch import materialize, materialize_and_measure
from wordwing.plans.shards import ShardHandler, probe_shards
from wordwing.plans.skew import lookup_join

# Approximate number of 64-bit bitmap words that a task intersects per batch.
WORDS_AT_ONCE = 2_000_000


def mine_closed_term_sets(
    documents: DataFrame,
    min_docs: int = 20,
    min_share: float = 0.1,
    analyzer: Analyzer = STANDARD_ANALYZER,
) -> DataFrame:
    """Find closed term sets that occur in at least ``min_docs`` and ``min_share`` of documents.

    Returns ``terms`` (sorted and space-separated), ``n_terms`` and ``support``. Documents without
    terms count toward the total. Sets contain one or more terms.
    """
    if min_docs < 1 or not 0 <= min_share <= 1:
        raise ValueError("min_docs must be at least 1, and min_share between 0 and 1")
    terms = F.array_distinct(analyzer.terms("text")).alias("terms")
    baskets, corpus_stats = materialize_and_measure(
        documents.select(F.monotonically_increasing_id().alias("doc"), terms),
        n=F.count("*"),
    )
    min_support = max(min_docs, math.ceil(Fraction(str(min_share)) * corpus_stats["n"]))
    postings = baskets.select("doc", F.explode("terms").alias("term"))
    frequent_terms = materialize(
        postings.groupBy("term").count().filter(F.col("count") >= min_support)
    )
    # Number items by ascending frequency, so itemsets are only extended with more frequent terms.
    items = materialize(
        with_running_totals(frequent_terms, [], ["count", "term"], {"item": F.lit(1)})
    )
    words, stats = materialize_and_measure(
        lookup_join(postings, items, ["term"], counted_in="count")
        .groupBy("item", word_index("doc").alias("word"))
        .agg(F.bit_or(bit_mask("doc")).alias("bits")),
        items=F.max("item"),
    )
    n_shards = (
        stats["items"]
        * corpus_stats["n"]
        // 64
        // limits.rows_per_task(words.sparkSession)
        + 1
    )

    item_counts = F.collect_list(F.struct("item", "count")).alias("further")
    empty_set = items.agg(
        F.array().cast("array<bigint>").alias("items"),
        F.lit(0).alias("newest"),
        F.lit(corpus_stats["n"]).cast("bigint").alias("support"),
        item_counts,
    )
    results, candidates = [], empty_set
    while True:
        closed_sets, stats = materialize_and_measure(
            _compute_closures(candidates),
            pairs=F.sum(F.size("growths").cast("bigint") * F.size("others")),
        )
        results.append(closed_sets.select("items", "support"))
        if not stats["pairs"]:
            return _decode_items(reduce(DataFrame.union, results), items)
        extended = _extend_itemsets(closed_sets)
        counts = _count_extension_support(
            extended, words, n_shards, stats["pairs"]
        ).filter(F.col("count") >= min_support)
        candidates = extended.join(
            counts.groupBy("set_id").agg(item_counts).hint("merge"), "set_id", "left"
        )
        candidates = candidates.withColumn("further", F.coalesce("further", F.array()))


def _compute_closures(itemsets: DataFrame) -> DataFrame:
    """Close each itemset by adding the ``further`` items that occur in all of its documents.

    If such an item precedes the ``newest`` item, the closure has a different parent and is pruned.
    ``others`` holds the remaining items, and ``growths`` those of them that follow ``newest``.
    """
    closure_items = F.filter(
        "further", lambda entry: entry["count"] == F.col("support")
    )["item"]
    remaining = F.filter("further", lambda entry: entry["count"] < F.col("support"))
    return itemsets.filter(
        F.forall(closure_items, lambda item: item > F.col("newest"))
    ).select(
        F.concat("items", closure_items).alias("items"),
        "support",
        remaining["item"].alias("others"),
        F.filter(remaining, lambda entry: entry["item"] > F.col("newest")).alias(
            "growths"
        ),
    )


def _extend_itemsets(closed_sets: DataFrame) -> DataFrame:
    """Extend each itemset by each item in ``growths``.

    Only the parent's ``others`` can be frequent with the extended itemset.
    """
    return closed_sets.select("items", "others", F.inline("growths")).select(
        F.monotonically_increasing_id().alias("set_id"),
        F.array_append("items", F.col("item")).alias("items"),
        F.col("item").alias("newest"),
        F.col("count").alias("support"),
        F.array_remove("others", F.col("item")).alias("others"),
    )


def _count_extension_support(
    itemsets: DataFrame, words: DataFrame, n_shards: int, n_pairs: int
) -> DataFrame:
    """Count the documents that contain both an itemset and each ``item`` in its ``others``.

    If the shards give too little parallelism, each is replicated and the itemsets are
    hash-partitioned across the replicas.
    """
    n_replicas = math.ceil(limits.tasks_for(itemsets.sparkSession, n_pairs) / n_shards)

    def assign_shards(df: DataFrame, shard: Column, replica: Column) -> DataFrame:
        assigned = df.withColumns({"shard": shard, "lane": replica})
        return assigned.withColumn(
            "shard", F.col("shard") * n_replicas + F.col("lane")
        ).drop("lane")

    def explode_range(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    queries = itemsets.filter(F.size("others") > 0).select("set_id", "items", "others")
    partial_counts = probe_shards(
        assign_shards(
            words, F.pmod(F.hash("word"), n_shards), explode_range(n_replicas)
        ),
        assign_shards(
            queries, explode_range(n_shards), F.pmod(F.hash("set_id"), n_replicas)
        ),
        n_shards * n_replicas,
        _load_bitmaps,
        "set_id bigint, item bigint, count bigint",
    )
    grouped = partial_counts.repartition("set_id").groupBy("set_id", "item")
    return grouped.agg(F.sum("count").alias("count"))


def _load_bitmaps(words: pa.RecordBatch) -> ShardHandler:
    """Return a handler that counts a shard's documents with all ``items`` and each of ``others``."""
    word_ids, column_idx = np.unique_inverse(words["word"])
    # The last row stays zero: item ids above this shard's maximum are clipped to it.
    bitmaps = np.zeros((words["item"].to_numpy().max() + 2, len(word_ids)), np.uint64)
    bitmaps[words["item"].to_numpy(), column_idx] = (
        words["bits"].to_numpy().view(np.uint64)
    )

    def count_support(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        n_items, n_others = (
            batch[name].value_lengths().to_numpy() for name in ("items", "others")
        )
        for chunk in batch_slices(
            n_items + n_others, WORDS_AT_ONCE // len(word_ids) + 1
        ):
            itemsets = batch[chunk]
            set_idx = np.repeat(np.arange(chunk.stop - chunk.start), n_others[chunk])
            item_bitmaps = bitmaps.take(
                itemsets["items"].flatten(), axis=0, mode="clip"
            )
            set_bitmaps = np.bitwise_and.reduceat(
                item_bitmaps, prefix_sums(n_items[chunk])[:-1]
            )
            other_items = itemsets["others"].flatten()
            intersections = set_bitmaps[set_idx] & bitmaps.take(
                other_items, axis=0, mode="clip"
            )
            counts = np.bitwise_count(intersections).sum(axis=1, dtype=np.int64)
            columns = [itemsets["set_id"].take(set_idx), other_items, counts]
            yield pa.record_batch(columns, ["set_id", "item", "count"]).filter(
                counts > 0
            )

    return count_support


def _decode_items(itemsets: DataFrame, items: DataFrame) -> DataFrame:
    """Map item ids back to their terms."""
    with_ids = itemsets.withColumn("set_id", F.monotonically_increasing_id())
    members = with_ids.select("set_id", "support", F.explode("items").alias("item"))
    return (
        lookup_join(members, items, ["item"])
        .groupBy("set_id", "support")
        .agg(F.sort_array(F.collect_list("term")).alias("terms"))
        .withColumns({"terms": F.array_join("terms", " "), "n_terms": F.size("terms")})
        .select("terms", "n_terms", "support")
    )
