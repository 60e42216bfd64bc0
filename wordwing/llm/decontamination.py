"""Detect benchmark contamination in documents, even if numbers, names or units were changed.

Items and documents are canonicalised into templates (see ``canonical``) and joined on the hashes of
their token windows. Matches with the same offset form an *alignment*, whose slots must be
*consistent*: names map one-to-one between item and document, and each item unit maps to a single
document unit. An inconsistent alignment is a different question, so only its verbatim parts count.

Items with the same template and the same pattern of repeated slots form a *family* and are matched
together, so a document is compared only once with a thousand variants of a question. Families are
matched independently of each other.

Tasks emit only the windows that pass a Bloom filter of the benchmark's windows, so the corpus is
read once and not shuffled, and the benchmark may be of any size. A very long text is loaded whole
in one task. An empty benchmark produces no matches, and an empty corpus produces no rows.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordwing.functions.numeric import zero_if_null
from wordwing.llm import canonical, tokens
from wordwing.llm.bloom import build_bloom_filter
from wordwing.llm.canonical import FIXED, NAME, NUMBER, UNIT, Template
from wordwing.llm.corpus import document_texts, sanitized_text
from wordwing.plans.scratch import materialize
from wordwing.plans.skew import fan_out_join, lookup_join, join_on_unique_keys

# Match levels from strictest to loosest, in the order of ``Template.window_keys``.
_VERBATIM, _SAME_NAMES, _TEMPLATE = range(3)

_ITEM_WINDOWS_SCHEMA = (
    "item_id bigint, family bigint, n_tokens bigint, position bigint, key bigint,"
    " looseness bigint, kinds array<tinyint>, slots array<bigint>"
)
_DOC_WINDOWS_SCHEMA = "doc_id bigint, seen_at bigint, key bigint, values array<bigint>"


@dataclass(frozen=True)
class MatchRule:
    """Thresholds that decide whether a document contains a benchmark item.

    Matching uses windows of ``window`` tokens, or the whole item if it is shorter. A match requires
    ``min_coverage`` of the item's tokens, or ``min_aligned`` tokens in one alignment. Changed names
    count as a different question unless at least ``min_fixed`` non-slot tokens match around them.
    Numbers in a question are often equal by coincidence, so they must stay equal only with
    ``bind_numbers``. An item with fewer than ``telling_tokens`` tokens is *short*: it has no slots,
    and is reported separately because it can easily occur by chance.
    """

    window: int = 8
    min_coverage: float = 0.7
    min_aligned: int = 13
    min_fixed: int = 8
    telling_tokens: int = 5
    bind_numbers: bool = False


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return a row per document and matched family of ``benchmark`` items (``item_id``, ``text``).

    Returns ``doc_id``, ``item_id``, the ``coverage`` of the item's tokens, whether it was
    ``reparameterised``, the family's distinct text count as ``n_items``, and whether the items are
    ``short``. The reported item is the closest match to the document; ties go to the smallest id,
    which may be null. Case, punctuation and whitespace are ignored, but a changed name must be
    capitalised. Null and empty texts match nothing. Documents are prepared by
    ``corpus.document_texts``; other columns are ignored.
    """
    return _find_leaks(document_texts(docs), benchmark, rule)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Aggregate the results of ``find_leaks`` into one row for every document.

    Returns ``doc_id``, ``contaminated``, ``n_items``, and the ``item_id``, ``coverage`` and
    ``reparameterised`` of the item with the highest coverage (ties go to the highest id), or null,
    0 and false if there is none. Short items are counted only in ``n_short_items``.
    """
    texts = document_texts(docs)
    is_short = F.col("short")
    doc_leaks = _find_leaks(texts, benchmark, rule).groupBy("doc_id")
    doc_leaks = doc_leaks.agg(
        F.sum(F.when(~is_short, F.col("n_items"))).alias("n_items"),
        F.sum(F.when(is_short, F.col("n_items"))).alias("n_short"),
        F.max(
            F.when(~is_short, F.struct("coverage", "item_id", "reparameterised"))
        ).alias("best"),
    )
    return join_on_unique_keys(
        texts.select("doc_id"), doc_leaks, ["doc_id"], "left"
    ).select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        zero_if_null("n_items").alias("n_items"),
        "best.item_id",
        F.coalesce("best.coverage", F.lit(0.0)).alias("coverage"),
        F.coalesce("best.reparameterised", F.lit(False)).alias("reparameterised"),
        zero_if_null("n_short").alias("n_short_items"),
    )


def _find_leaks(texts: DataFrame, benchmark: DataFrame, rule: MatchRule) -> DataFrame:
    min_item_id = F.min("item_id").cast("bigint").alias("item_id")
    items = benchmark.groupBy(sanitized_text()).agg(min_item_id)
    windows = items.mapInArrow(partial(_item_windows, rule=rule), _ITEM_WINDOWS_SCHEMA)
    grouped_windows = windows.groupBy(*windows.drop("item_id").columns)
    item_windows = materialize(
        grouped_windows.agg(min_item_id, F.count("*").alias("n_holders"))
    )
    first_windows = item_windows.filter(
        (F.col("position") == 0) & (F.col("looseness") == _VERBATIM)
    )
    family_sizes = first_windows.groupBy("family").agg(
        F.sum("n_holders").alias("n_items")
    )

    widths = [
        width for (width,) in first_windows.select(F.size("kinds")).distinct().collect()
    ]
    extract_candidates = partial(
        _document_windows,
        widths=widths,
        is_wanted=build_bloom_filter(item_windows, "key"),
    )
    matches = fan_out_join(
        materialize(texts.mapInArrow(extract_candidates, _DOC_WINDOWS_SCHEMA)),
        item_windows,
        ["key"],
    )
    leaks = lookup_join(
        _score_alignments(_alignments(matches, rule), rule), family_sizes, ["family"]
    )
    is_short = (F.col("n_tokens") < rule.telling_tokens).alias("short")
    return leaks.select(
        "doc_id", "item_id", "coverage", "reparameterised", "n_items", is_short
    )


def _item_windows(
    batches: Iterator[pa.RecordBatch], rule: MatchRule
) -> Iterator[pa.RecordBatch]:
    """Yield the items' windows. A bound slot stores the position where its value first occurs."""
    for block in tokens.iter_text_blocks(batches):
        items = canonical.canonicalise(block["text"])
        token_rows, lengths = items.owners, items.lengths
        items = replace(
            items, kinds=items.kinds * (lengths >= rule.telling_tokens)[token_rows]
        )
        positions = np.arange(len(token_rows)) - items.offsets[token_rows]
        unique_values = np.unique_all(
            tokens.combine_hashes(token_rows.astype(np.uint64), items.values)
        )
        is_bound = np.isin(items.kinds, [NAME, UNIT, *[NUMBER] * rule.bind_numbers])
        slots = np.where(
            is_bound,
            positions[unique_values.indices[unique_values.inverse_indices]],
            -1,
        )

        slot_hashes = tokens.combine_hashes(
            positions.astype(np.uint64), slots.astype(np.uint64)
        )
        family_hashes = np.zeros(len(block), np.uint64)
        masked = items.blanked(items.kinds != FIXED)
        np.add.at(family_hashes, token_rows, tokens.combine_hashes(slot_hashes, masked))
        widths = np.minimum(lengths, rule.window)
        for width in np.unique(widths[widths > 0]).tolist():
            for match_level, (starts, keys) in enumerate(_distinct_keys(items, width)):
                has_width = widths[token_rows[starts]] == width
                starts, rows = starts[has_width], token_rows[starts[has_width]]
                yield pa.record_batch(
                    {
                        "item_id": block["item_id"].take(rows),
                        "family": family_hashes[rows].view(np.int64),
                        "n_tokens": lengths[rows],
                        "position": positions[starts],
                        "key": keys[has_width].view(np.int64),
                        "looseness": np.full(len(rows), match_level),
                        "kinds": _extract_windows(items.kinds, starts, width),
                        "slots": _extract_windows(slots, starts, width),
                    }
                )


def _document_windows(
    batches: Iterator[pa.RecordBatch],
    widths: list[int],
    is_wanted: Callable[[np.ndarray], np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Yield the document windows whose key may match an item's, with their token values."""
    for block in tokens.iter_text_blocks(batches):
        docs = canonical.canonicalise(block["text"])
        for width in widths:
            for starts, keys in _distinct_keys(docs, width):
                is_candidate = is_wanted(keys)
                starts = starts[is_candidate]
                rows = np.searchsorted(docs.offsets, starts, "right") - 1
                yield pa.record_batch(
                    {
                        "doc_id": block["doc_id"].take(rows),
                        "seen_at": starts - docs.offsets[rows],
                        "key": keys[is_candidate].view(np.int64),
                        "values": _extract_windows(
                            docs.values.view(np.int64), starts, width
                        ),
                    }
                )


def _distinct_keys(
    templates: Template, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield window starts and keys per match level, strictest first, skipping unchanged keys."""
    starts = templates.window_starts(width)
    previous_keys = None
    for keys in templates.window_keys(width):
        is_new = slice(None) if previous_keys is None else keys != previous_keys
        yield starts[is_new], keys[is_new]
        previous_keys = keys


def _extract_windows(
    values: np.ndarray, starts: np.ndarray, width: int
) -> pa.ListArray:
    indices = (starts[:, None] + np.arange(width)).ravel()
    return tokens.to_list_array(values[indices], np.arange(len(starts)) * width)


def _alignments(matches: DataFrame, rule: MatchRule) -> DataFrame:
    """Return each alignment with its ``covered`` item positions, bounded by the item's length."""
    span = F.sequence("position", F.col("position") + F.size("kinds") - 1)
    bound_slots = F.filter(
        F.arrays_zip("kinds", "slots", "values"), lambda token: token["slots"] >= 0
    )

    def collect_union(arrays: Column) -> Column:
        return F.array_distinct(F.flatten(F.collect_list(arrays)))

    def all_distinct(values: Column) -> Column:
        return F.size(F.array_distinct(values)) == F.size(values)

    offset = F.col("seen_at") - F.col("position")
    alignments = matches.groupBy("doc_id", "family", "n_tokens", offset).agg(
        collect_union(bound_slots).alias("bindings"),
        collect_union(span).alias("as_template"),
        collect_union(F.when(F.col("looseness") < _TEMPLATE, span)).alias("same_names"),
        collect_union(F.when(F.col("looseness") < _SAME_NAMES, span)).alias("verbatim"),
        collect_union(F.filter(span, lambda _, i: F.col("kinds")[i] == FIXED)).alias(
            "fixed"
        ),
        F.min(F.struct("n_holders", "item_id")).alias("closest"),
    )
    name_bindings = F.filter("bindings", lambda token: token["kinds"] == NAME)
    is_consistent = all_distinct(F.col("bindings")["slots"]) & all_distinct(
        name_bindings["values"]
    )
    covered = (
        F.when(~is_consistent, F.col("verbatim"))
        .when(F.size("fixed") < rule.min_fixed, F.col("same_names"))
        .otherwise(F.col("as_template"))
    )
    is_reparameterised = (F.size("covered") > F.size("verbatim")).alias(
        "reparameterised"
    )
    with_coverage = alignments.withColumn("covered", covered)
    return with_coverage.select(
        "doc_id", "family", "n_tokens", "closest", "covered", is_reparameterised
    )


def _score_alignments(alignments: DataFrame, rule: MatchRule) -> DataFrame:
    meets_min_aligned = F.col("n_aligned") >= rule.min_aligned
    return (
        alignments.withColumn("n_aligned", F.size("covered"))
        .withColumn("covered", F.explode("covered"))
        .groupBy("doc_id", "family", "n_tokens")
        .agg(
            (F.size(F.collect_set("covered")) / F.col("n_tokens")).alias("coverage"),
            F.max("n_aligned").alias("n_aligned"),
            F.bool_or("reparameterised").alias("reparameterised"),
            F.min("closest")["item_id"].alias("item_id"),
        )
        .filter(meets_min_aligned | (F.col("coverage") >= rule.min_coverage))
    )
