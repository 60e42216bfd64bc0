"""Cluster near-duplicate documents with an inverted-index join on MinHash coordinates.

1. Documents with identical shingle sets are collapsed into one canonical document.
2. Each document is added to a *posting list* for every (coordinate, value) of its signature.
3. *Prefix filtering.* A pair needs ``min_matches`` collisions, so it must also collide outside the
   ``min_matches - 1`` longest lists of either document. Those postings are dropped, which removes
   common phrases from the join (Li, Lu and Lu, 2008).
4. *Skip merging.* The remaining lists are merged, counting each pair's collisions over the full
   signature and skipping documents already in the same component. A long list is first merged
   against a single pivot, its most typical document. This connects a large group of near-duplicates
   in linear time, so the full merge that every list eventually gets only has to compare the
   documents outside that component.
5. Documents sharing a template fill lists without being near-duplicates. For lists that stay dense,
   the shingles unique to each document are counted. Two documents that both have too many unique
   shingles cannot match, and are skipped as if they were in the same component.
6. Pairs with enough collisions that are not pruned by a lossless bound are verified against their
   full shingle sets.

Long lists are partitioned into tiles, and each text is shuffled once per tile rather than once per
pair. Neither list length nor the number of matches per document is capped. Each text is held in
memory by a single task, however long. Empty input returns no rows.
"""

import itertools
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordwing.functions.numeric import sums
from wordwing.llm import minhash
from wordwing.llm.components import connected_components
from wordwing.llm.corpus import document_texts
from wordwing.llm.minhash import SimilarityConfig
from wordwing.plans import limits
from wordwing.plans.scratch import materialize
from wordwing.plans.skew import (
    anti_join,
    count_rows_per_key,
    lookup_join,
    salted_join,
    join_on_unique_keys,
)
from wordwing.plans.workspace import Workspace, workspace

# A list is fully merged once at most this many documents are outside its largest component:
# (first iteration, later iterations).
_FEW_OUTSIDERS = 8, 512
# It is also fully merged if a pivot merge leaves more than this fraction of them outside.
_STALL_RATIO = 0.75
# Lower bound on a document's weight (its shingle count) when sizing tiles.
_MIN_WEIGHT = 1000
# Document weight whose marks and parities use as much memory as one regular row during a merge.
_WEIGHT_PER_ROW = 100
# Bytes of text that count as one regular row during verification.
_TEXT_BYTES_PER_ROW = 16


def cluster_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest id in the document's connected component, and ``kept`` is true
    for the document with that id. A text that is null or has no words has no shingles and matches
    nothing. Documents are read with ``corpus.document_texts``; other columns are ignored.
    """
    texts = document_texts(docs)
    with workspace(docs.sparkSession) as ws:
        signatures = ws.save(
            texts.mapInArrow(
                partial(minhash.sign, rule=rule), minhash.SIGNATURES_SCHEMA
            )
        )
        canonical_ids = ws.save(_with_canonical_id(signatures))
        duplicate_ids = canonical_ids.filter(
            F.col("first_copy") != F.col("doc_id")
        ).select("doc_id")
        deduplicated = anti_join(signatures.filter("n_shingles > 0"), duplicate_ids)
        roots = _find_connected_components(
            _build_prefix_postings(deduplicated, rule, ws), signatures, texts, rule, ws
        )

        roots = roots.withColumnRenamed("high", "first_copy")
        component = F.coalesce("low", "first_copy")
        clusters = lookup_join(canonical_ids, roots, ["first_copy"], "left").select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            (component == F.col("doc_id")).alias("kept"),
        )
        return materialize(clusters)


def _with_canonical_id(signatures: DataFrame) -> DataFrame:
    """Map each document to ``first_copy``, the smallest id with an identical shingle set."""
    digests = signatures.select("doc_id", "n_shingles", "set_digest")
    duplicate_groups = (
        digests.filter("n_shingles > 0")
        .groupBy("set_digest")
        .agg(F.min("doc_id").alias("first_copy"), F.count("*").alias("n_copies"))
        .filter("n_copies > 1")
    )
    return lookup_join(digests, duplicate_groups, ["set_digest"], "left").select(
        "doc_id", "n_shingles", F.coalesce("first_copy", "doc_id").alias("first_copy")
    )


def _build_prefix_postings(
    signatures: DataFrame, rule: SimilarityConfig, ws: Workspace
) -> DataFrame:
    """Build each document's postings, excluding its longest lists and any singleton lists.

    A document's ``typicality`` increases with the lengths of its posting lists.
    """
    coordinates = signatures.select(
        "doc_id", F.posexplode("signature").alias("coordinate", "value")
    )
    postings = coordinates.select(
        "doc_id", F.xxhash64("coordinate", "value").alias("list")
    )
    list_lengths = ws.save(count_rows_per_key(postings, ["list"]).filter("n_rows > 1"))
    rank_window = Window.partitionBy("doc_id").orderBy(F.col("n_rows").desc(), "list")
    doc_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    typicality = F.sum(F.log("n_rows")).over(doc_window).cast("bigint")
    return ws.save(
        salted_join(postings, list_lengths, ["list"], counts=list_lengths)
        .withColumns(
            {"place": F.row_number().over(rank_window), "typicality": typicality}
        )
        .filter(F.col("place") >= rule.min_matches)
        .join(signatures.select("doc_id", "n_shingles").hint("merge"), "doc_id")
        .select("list", "doc_id", "n_shingles", "typicality")
    )


def _find_connected_components(
    postings: DataFrame,
    signatures: DataFrame,
    texts: DataFrame,
    rule: SimilarityConfig,
    ws: Workspace,
) -> DataFrame:
    """Merge lists until all are resolved; return edges from ``high`` to its root ``low``."""
    roots = postings.select(
        F.col("doc_id").alias("high"), F.col("doc_id").alias("low")
    ).limit(0)
    postings = postings.withColumns(
        {"component": F.col("doc_id"), "were_outside": F.lit(None)}
    )
    for iteration in itertools.count():
        merge_plan, metrics = _materialize_merge_plan(postings, iteration, ws)
        if metrics["crowded"]:
            postings = ws.save(
                _group_dissimilar_docs(postings, merge_plan, texts, rule, ws)
            )
            merge_plan, metrics = _materialize_merge_plan(postings, iteration, ws)
        if not metrics["postings"]:
            return roots
        planned_postings = salted_join(
            postings.drop("were_outside"), merge_plan, ["list"], counts=merge_plan
        )
        candidates = ws.save(
            _find_candidate_pairs(planned_postings, signatures, metrics["tiled"], rule)
        )
        edges = ws.save(_verify_candidates(candidates, texts, rule, ws))
        if not edges.isEmpty():
            roots = connected_components(edges.unionByName(roots))
        if not metrics["unfinished"]:
            return roots
        postings = ws.save(_get_unresolved_postings(postings, merge_plan, roots))


def _is_dense_list() -> Column:
    return F.col("in_full") & (F.col("n_outside") > _FEW_OUTSIDERS[1])


def _materialize_merge_plan(
    postings: DataFrame, iteration: int, ws: Workspace
) -> tuple[DataFrame, dict]:
    return ws.save_and_measure(
        _plan_list_merges(postings, iteration),
        postings=F.sum("n_rows"),
        tiled=F.sum(
            F.col("weight") * (F.col("probe_bands") + F.col("target_bands") - 1)
        ),
        unfinished=F.count_if(~F.col("in_full")),
        crowded=F.count_if(_is_dense_list()),
    )


def _group_dissimilar_docs(
    postings: DataFrame,
    merge_plan: DataFrame,
    texts: DataFrame,
    rule: SimilarityConfig,
    ws: Workspace,
) -> DataFrame:
    """Assign a shared component label to documents in dense lists that cannot match each other.

    Let u be the number of a document's shingles that are unique among these documents, and c the
    number of the rest. Two documents share at most the mean of their c, and differ in all their u.
    So if each has a c that is too small relative to twice its own u, the pair is below the
    threshold. The label is the id of one such document (``is_loner``) that no other document in
    these postings uses as its component.
    """
    dense_lists = merge_plan.filter(_is_dense_list()).select("list", "n_rows")
    dense_docs = lookup_join(postings, dense_lists, ["list"], counted_in="n_rows")
    dense_docs = ws.save(dense_docs.select("doc_id", "n_shingles").distinct())
    shingles = join_on_unique_keys(
        texts, dense_docs.select("doc_id"), ["doc_id"], "semi"
    ).mapInArrow(
        partial(minhash.shingle_holders, rule=rule),
        "shingle bigint, doc_id bigint, n bigint",
    )
    doc_frequencies = shingles.groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"), *sums("n")
    )
    unique_counts = dense_docs.join(
        count_rows_per_key(doc_frequencies.filter("n = 1"), ["doc_id"]).hint("merge"),
        "doc_id",
    )
    n_unique = F.col("n_rows")
    n_common = F.col("n_shingles") - F.col("n_rows")
    dissimilar_docs = unique_counts.filter(
        (100 - rule.percent) * n_common < 2 * rule.percent * n_unique
    )
    dissimilar_docs = ws.save(
        dissimilar_docs.select("doc_id", F.lit(True).alias("is_loner"))
    )

    used_labels = postings.filter("component != doc_id").select(
        F.col("component").alias("doc_id")
    )
    label = (
        anti_join(dissimilar_docs, used_labels.distinct())
        .agg(F.min("doc_id"))
        .first()[0]
    )
    new_component = F.coalesce(F.when(F.col("is_loner"), label), "component")
    flagged_postings = join_on_unique_keys(
        postings, dissimilar_docs, ["doc_id"], "left"
    )
    return flagged_postings.withColumn("component", new_component).drop("is_loner")


def _plan_list_merges(postings: DataFrame, iteration: int) -> DataFrame:
    """Plan the next merge of each posting list that spans multiple components.

    Documents outside the ``anchor`` component are the probes. In a full merge (``in_full``) the
    anchor is the largest component and every document is a target; otherwise the ``pivot`` is the
    only target. The pivot is the most typical document in the first iteration, and random after.

    A group of similar documents produces dozens of lists with nearly the same members. Lists with
    the same first and last sample key and the same plan form a ``bundle`` and are merged together.
    """
    sample_key = F.xxhash64("doc_id", F.lit(iteration))
    if not iteration:
        sample_key = F.shiftright(sample_key, 24) - F.shiftleft("typicality", 40)
    components = postings.groupBy("list", "component").agg(
        F.count("*").alias("size"),
        F.sum(F.greatest("n_shingles", F.lit(_MIN_WEIGHT))).alias("weight"),
        F.min(sample_key).alias("draw"),
        F.max(sample_key).alias("last_draw"),
        F.min_by("doc_id", sample_key).alias("drawn"),
        F.max("were_outside").alias("were_outside"),
    )
    n_outside = F.sum("size") - F.max("size")
    is_stalled = F.coalesce(
        n_outside > _STALL_RATIO * F.max("were_outside"), F.lit(False)
    )
    is_full_merge = (n_outside <= _FEW_OUTSIDERS[iteration > 0]) | is_stalled
    band_weight = max(limits.rows_per_task(postings.sparkSession), 4 * _MIN_WEIGHT)

    def get_anchor_value(col_name: str) -> Column:
        largest = F.when(
            is_full_merge & (F.max("size") > 1), F.max_by(col_name, "size")
        )
        return F.coalesce(largest, F.min_by(col_name, "draw"))

    def compute_band_count(weight: Column) -> Column:
        """Round the band count up to a power of two so lists of similar length share a plan."""
        return F.pow(2, F.ceil(F.log2(F.ceil(weight / band_weight)))).cast("bigint")

    merge_plan = components.groupBy("list").agg(
        F.sum("size").alias("n_rows"),
        F.sum("weight").alias("weight"),
        F.max("last_draw").alias("last_draw"),
        n_outside.alias("n_outside"),
        is_full_merge.alias("in_full"),
        get_anchor_value("component").alias("anchor"),
        F.min_by("drawn", "draw").alias("pivot"),
        compute_band_count(F.sum("weight") - get_anchor_value("weight")).alias(
            "probe_bands"
        ),
        F.when(is_full_merge, compute_band_count(F.sum("weight")))
        .otherwise(1)
        .alias("target_bands"),
    )
    bundle = F.xxhash64(
        "pivot", "last_draw", "in_full", "anchor", "probe_bands", "target_bands"
    )
    return (
        merge_plan.filter("n_outside > 0")
        .withColumn("bundle", bundle)
        .drop("last_draw")
    )


def _find_candidate_pairs(
    planned_postings: DataFrame,
    signatures: DataFrame,
    tiled_weight: int,
    rule: SimilarityConfig,
) -> DataFrame:
    """Partition each bundle into a probe-by-target grid of tiles and find candidates per tile.

    A pair found in several bundles is assigned to the lowest one, which concentrates a group's
    pairs in a small number of tiles.
    """
    row, column = (
        F.pmod(F.xxhash64("doc_id"), F.col(name))
        for name in ("probe_bands", "target_bands")
    )
    is_probe = F.col("component") != F.col("anchor")
    is_target = F.col("in_full") | (F.col("doc_id") == F.col("pivot"))
    width = F.col("target_bands")
    empty_array = F.array().cast("array<bigint>")
    row_cells = F.sequence(row * width, (row + 1) * width - 1)
    column_cells = F.sequence(column, F.col("probe_bands") * width - 1, width)
    cells = F.array_union(
        F.when(is_probe, row_cells).otherwise(empty_array),
        F.when(is_target, column_cells).otherwise(empty_array),
    )
    tiles = planned_postings.withColumn("cell", F.explode(cells)).select(
        F.xxhash64("bundle", "cell").alias("tile"),
        "bundle",
        "doc_id",
        "n_shingles",
        F.when(is_probe, F.col("component")).alias("component"),
        (is_probe & (F.expr("cell div target_bands") == row)).alias("probes"),
        (is_target & (F.col("cell") % width == column)).alias("targeted"),
    )

    def find_candidates(postings: pa.Table) -> pa.Table:
        return minhash.find_candidates_in_tiles(postings, rule)

    n_batches = limits.tasks_for(
        planned_postings.sparkSession, tiled_weight // _WEIGHT_PER_ROW
    )
    return (
        tiles.repartition("doc_id")
        .distinct()
        .join(signatures.select("doc_id", "marks", "parities").hint("merge"), "doc_id")
        .withColumn("batch", F.pmod("tile", F.lit(n_batches)))
        .groupBy("batch")
        .applyInArrow(
            find_candidates, "high bigint, low bigint, bundle bigint, tile bigint"
        )
        .groupBy("high", "low")
        .agg(F.min_by("tile", "bundle").alias("tile"))
    )


def _verify_candidates(
    pairs: DataFrame, texts: DataFrame, rule: SimilarityConfig, ws: Workspace
) -> DataFrame:
    """Return the candidate ``pairs`` whose full shingle sets meet the similarity threshold."""
    tile_docs = pairs.select(
        "tile", F.explode(F.array("high", "low")).alias("doc_id")
    ).distinct()
    tile_docs = ws.save(tile_docs)
    candidate_texts, metrics = ws.save_and_measure(
        join_on_unique_keys(
            texts, count_rows_per_key(tile_docs, ["doc_id"]), ["doc_id"], "inner"
        ),
        bytes=F.sum(F.octet_length("text") * F.col("n_rows")),
    )
    n_rows = metrics["bytes"] // _TEXT_BYTES_PER_ROW + pairs.count()
    n_batches = limits.tasks_for(pairs.sparkSession, n_rows)
    batch = F.pmod("tile", F.lit(n_batches)).alias("batch")
    batched_texts = salted_join(
        tile_docs.select(batch, "doc_id"),
        candidate_texts,
        ["doc_id"],
        counts=candidate_texts,
    )

    def verify_batch(pair_table: pa.Table, text_table: pa.Table) -> pa.Table:
        return minhash.verify_pairs(pair_table, text_table, rule)

    batched_pairs = pairs.select(batch, "high", "low").groupBy("batch")
    return batched_pairs.cogroup(batched_texts.groupBy("batch")).applyInArrow(
        verify_batch, "high bigint, low bigint"
    )


def _get_unresolved_postings(
    postings: DataFrame, merge_plan: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return the postings of lists merged only against a pivot, with updated component labels."""
    unresolved_lists = merge_plan.filter(~F.col("in_full")).select(
        "list", "n_rows", "n_outside"
    )
    remaining = lookup_join(postings, unresolved_lists, ["list"], counted_in="n_rows")
    labelled = join_on_unique_keys(
        remaining, roots.withColumnRenamed("high", "doc_id"), ["doc_id"], "left"
    )
    return labelled.select(
        "list",
        "doc_id",
        "n_shingles",
        "typicality",
        F.col("n_outside").alias("were_outside"),
        F.coalesce("low", "doc_id").alias("component"),
    )
