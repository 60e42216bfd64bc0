"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF (see ``crf``) is trained on labelled tokens. When only document-level labels are available,
``label_tokens`` derives token labels by weak supervision: it finds *cues* (words, stems and phrases
significantly associated with toxic documents) and tags them in those documents. A document's score
is a logistic function of its tokens' forward-backward marginals, fitted to the document labels.

Tokens are case-insensitive runs of letters and digits. A score depends only on the text. Documents
are read with ``corpus.document_texts``; other columns are ignored. Null or empty text has no spans
and gets the baseline score. Null labels are ignored, a document with conflicting labels is treated
as toxic, and a model trained without toxic examples scores every text below 0.5. Each text is
loaded whole in a single task, however long it is. Empty input returns no rows.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordwing.functions.numeric import zero_if_null
from wordwing.llm import crf, tokens
from wordwing.llm.corpus import document_texts
from wordwing.llm.fitting import bounded_sample, minimize, bounded_sample_large, sigmoid
from wordwing.llm.tokens import Tokens
from wordwing.plans.scratch import materialize
from wordwing.plans.skew import (
    anti_join,
    count_rows_per_key,
    lookup_join,
    apply_bloom_filter,
    join_on_unique_keys,
)
from wordwing.plans.workspace import workspace

_TOKEN_PATTERN = re.compile(r"[^\W_]+")
_EXCERPT_TOKENS = 12
# Minimum log-likelihood ratio for a cue to be significant, keyed by n-gram width. The p-value is
# about 1e-5 for single words and lower for phrases, because far more phrases are tested.
_MIN_EVIDENCE = {1: 9.0, 2: 14.0, 3: 14.0}

_OCCURRENCES_SCHEMA = "doc_id bigint, toxic boolean, word string, context bigint"
_EXCERPTS_SCHEMA = "doc_id bigint, start bigint, cued boolean, tokens array<string>, tags array<boolean>"
_SCORES_SCHEMA = (
    "doc_id bigint, score double, expected_toxic_tokens double,"
    " spans array<struct<start: int, end: int, probability: double>>"
)
_SPAN_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "probability": pa.float64()}
)


@dataclass(frozen=True)
class TrainingLimits:
    """Caps on the number of labelled documents and excerpts (about 12 tokens each) to train on."""

    max_documents: int = 20_000
    max_excerpts: int = 24_000


@dataclass(frozen=True)
class ToxicityModel:
    """A token ``tagger`` and the logistic regression ``weights`` that score its marginals."""

    tagger: crf.Tagger
    weights: np.ndarray


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    labelled_tokens: DataFrame | None = None,
    limits: TrainingLimits = TrainingLimits(),
) -> ToxicityModel:
    """Train a model from ``labels`` (``doc_id``; ``toxic`` 0 or 1) for a subset of ``docs``.

    ``labelled_tokens`` holds annotated excerpts with the array columns ``tokens`` and ``tags``
    (true for toxic). If omitted, it is derived from the document labels.
    """
    texts = document_texts(docs)
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    valid_labels = doc_labels.dropna().join(texts.select("doc_id"), "doc_id")
    sampled_labels = F.broadcast(
        bounded_sample_large(valid_labels, limits.max_documents, "doc_id")
    )
    with workspace(docs.sparkSession) as work:
        sample = work.save(texts.join(sampled_labels, "doc_id"))
        if labelled_tokens is None:
            labelled_tokens = label_tokens(sample, limits)
        tagger = _fit_tagger(labelled_tokens, limits)
        return ToxicityModel(tagger, _fit_score_weights(sample, tagger))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``expected_toxic_tokens`` and ``spans`` per document.

    A span is a run of tokens with a toxic probability above 0.5. It has the character offsets
    ``start`` (zero-based) and ``end`` (exclusive), and the maximum ``probability`` of its tokens.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in tokens.iter_text_blocks(batches):
            words = _tokenize(block)
            marginals = model.tagger.marginals(words)
            text_marginals = zip(
                block["text"], np.split(marginals, words.offsets[1:-1])
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "score": sigmoid(
                        _build_score_features(words, marginals) @ model.weights
                    ),
                    "expected_toxic_tokens": words.sum_per_text(marginals),
                    "spans": pa.array(
                        [_extract_toxic_spans(*pair) for pair in text_marginals],
                        pa.list_(_SPAN_TYPE),
                    ),
                }
            )

    return document_texts(docs).mapInArrow(score_batches, _SCORES_SCHEMA)


def label_tokens(
    sample: DataFrame, limits: TrainingLimits = TrainingLimits()
) -> DataFrame:
    """Build tagged excerpts from documents with ``doc_id``, ``text`` and a boolean ``toxic``.

    A token is tagged if it is part of a cue in a toxic document. The sample is stratified: half of
    the excerpts contain a word from some cue, whether tagged or not, and half do not.
    """
    stem_set = F.collect_set(F.struct("stem", "is_cue")).alias("held")
    doc_stems = _cues_by_document(sample).groupBy("doc_id").agg(stem_set)
    excerpts = join_on_unique_keys(sample, doc_stems, ["doc_id"], "left").mapInArrow(
        _extract_excerpts, _EXCERPTS_SCHEMA
    )
    with_cue, without_cue = (
        bounded_sample(
            excerpts.filter(condition), limits.max_excerpts // 2, "doc_id", "start"
        )
        for condition in ("cued", "not cued")
    )
    return with_cue.union(without_cue).select("tokens", "tags")


def _tokenize(block: pa.RecordBatch) -> Tokens:
    return tokens.split_words(block["text"]).refined(_TOKEN_PATTERN.findall)


def _extract_stem_occurrences(documents: DataFrame, width: int) -> DataFrame:
    """Explode ``_extract_occurrences`` by candidate ``stem``: the n-gram and any word prefixes."""
    ngram = F.col("word")
    occurrences = documents.mapInArrow(
        partial(_extract_occurrences, width=width), _OCCURRENCES_SCHEMA
    )
    prefixes = [ngram.substr(1, n) for n in crf.STEM_LENGTHS] if width == 1 else []
    return occurrences.withColumn(
        "stem", F.explode(F.array_distinct(F.array(ngram, *prefixes)))
    )


def _find_stem_occurrences(
    sample: DataFrame, stems: DataFrame, width: int
) -> DataFrame:
    return lookup_join(_extract_stem_occurrences(sample, width), stems, ["stem"])


def _cues_by_document(sample: DataFrame) -> DataFrame:
    """Return each ``stem`` in a document that is a cue (``is_cue``) or a word of a cue phrase.

    Phrases are mined only from documents that are not already explained by a shorter cue.
    """
    results, unexplained = [], sample
    for width in _MIN_EVIDENCE:
        cues = materialize(_find_cues(unexplained, width))
        if results and cues.isEmpty():
            continue
        cue_matches = materialize(_find_stem_occurrences(sample, cues, width))
        results.append(cue_matches.withColumn("is_cue", F.lit(True)))
        unexplained = anti_join(
            unexplained, cue_matches.filter("toxic").select("doc_id").distinct()
        )
        if width > 1:
            phrase_words = F.explode(
                F.regexp_extract_all("stem", F.lit("[^ ]+ "), 0)
            ).alias("stem")
            word_matches = _find_stem_occurrences(
                sample, cues.select(phrase_words).distinct(), 1
            )
            results.append(word_matches.withColumn("is_cue", F.lit(False)))
    return reduce(DataFrame.union, results)


def _find_cues(sample: DataFrame, width: int) -> DataFrame:
    """Return each ``stem`` that occurs mostly in toxic documents, by a likelihood-ratio test.

    Occurrences are deduplicated by their neighbouring words. Otherwise every rare word in a heavily
    duplicated toxic document would qualify as a cue. Documents containing the stem must also be
    toxic far more often than others, or a single long document could turn the common stems of its
    language into cues.
    """
    text_bytes = F.octet_length("text")
    toxic = F.col("toxic")
    prior = sample.agg(
        F.try_divide(F.sum(F.when(toxic, text_bytes)), F.sum(text_bytes))
    ).first()[0]
    if not prior or prior == 1:
        return sample.select(F.lit("").alias("stem")).limit(0)
    min_context_ratio = (1 + prior) / 2
    min_doc_ratio = (prior + min_context_ratio) / 2
    candidates = _find_candidate_stems(
        sample, width, _MIN_EVIDENCE[width] / -math.log(prior), min_doc_ratio
    )
    if candidates.isEmpty():
        return candidates

    def llr_term(count: Column, expected_ratio: float) -> Column:
        return zero_if_null(count * F.log(count / F.count("*") / expected_ratio))

    def filter_stems(condition: Column, *dedup_cols: str) -> DataFrame:
        grouped = (
            occurrences.select("stem", "toxic", *dedup_cols).distinct().groupBy("stem")
        )
        return grouped.agg(condition.alias("holds")).filter("holds").select("stem")

    occurrences = materialize(_find_stem_occurrences(sample, candidates, width))
    n_toxic = F.count_if(toxic)
    llr = llr_term(n_toxic, prior) + llr_term(F.count_if(~toxic), 1 - prior)
    is_significant = (llr >= _MIN_EVIDENCE[width]) & (
        n_toxic >= min_context_ratio * F.count("*")
    )
    has_doc_support = (n_toxic > 1) & (n_toxic >= min_doc_ratio * F.count("*"))
    return filter_stems(is_significant, "word", "context").intersect(
        filter_stems(has_doc_support, "doc_id")
    )


def _find_candidate_stems(
    sample: DataFrame, width: int, min_count: float, min_ratio: float
) -> DataFrame:
    """Return the stems whose toxic occurrences reach ``min_count`` and ``min_ratio`` of the total.

    Plain counts are partially aggregated before the shuffle, so this is a cheap prefilter that
    leaves few stems for the full significance test.
    """
    in_toxic, in_clean = (
        _extract_stem_occurrences(sample.filter(condition), width)
        for condition in ("toxic", "not toxic")
    )
    frequent = materialize(
        in_toxic.groupBy("stem").count().filter(F.col("count") >= min_count)
    )
    clean_counts = count_rows_per_key(
        apply_bloom_filter(in_clean, frequent.select("stem")), ["stem"]
    )
    meets_ratio = F.col("count") >= min_ratio * (
        F.col("count") + zero_if_null("n_rows")
    )
    joined = frequent.join(clean_counts.hint("merge"), "stem", "left")
    return materialize(joined.filter(meets_ratio).select("stem"))


def _format_phrases(words: Tokens, starts: np.ndarray, width: int) -> pa.Array:
    """Return the lowercased phrases at ``starts``, with a space after each word."""
    lowercased = pc.utf8_lower(words.vocabulary)
    parts = [lowercased.take(words.values[starts + n]) for n in range(width)]
    return pc.binary_join_element_wise(*parts, "", " ")


def _extract_occurrences(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the first occurrence of each n-gram per document, with a hash of the adjacent words."""
    for block in tokens.iter_text_blocks(batches):
        words = _tokenize(block)
        hashed = words.hashed()
        starts = words.window_starts(width)
        doc_indices = words.owners
        phrase_hashes = tokens.ngram_hashes(hashed, width)
        dedup_keys = tokens.combine_hashes(
            doc_indices[starts].astype(np.uint64), phrase_hashes
        )
        first = starts[np.unique(dedup_keys, return_index=True)[1]]
        doc_start = words.offsets[doc_indices[first]]
        doc_end = words.offsets[doc_indices[first] + 1]
        context_hashes = hashed.values[
            [np.maximum(first - 1, doc_start), np.minimum(first + width, doc_end - 1)]
        ]
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"].take(doc_indices[first]),
                "toxic": block["toxic"].take(doc_indices[first]),
                "word": _format_phrases(words, first, width),
                "context": tokens.combine_hashes(*context_hashes).view(np.int64),
            }
        )


def _stem_match_mask(words: Tokens, stems: pa.Array) -> np.ndarray:
    """Return a mask of the tokens that match one of ``stems`` or are part of a matching phrase."""
    padded_words = pc.binary_join_element_wise(pc.utf8_lower(words.vocabulary), " ", "")
    forms = [
        padded_words,
        *(pc.utf8_slice_codeunits(padded_words, 0, n) for n in crf.STEM_LENGTHS),
    ]
    has_stem = np.logical_or.reduce(
        [np.asarray(pc.is_in(form, stems)) for form in forms]
    )
    mask = has_stem[words.values]
    for width in set(pc.count_substring(stems, " ").to_pylist()) - {0, 1}:
        starts = words.window_starts(width)
        match_starts = starts[
            np.asarray(pc.is_in(_format_phrases(words, starts, width), stems))
        ]
        mask[match_starts[:, None] + np.arange(width)] = True
    return mask


def _extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split documents into excerpts tagged from their ``held`` stems, rarely splitting a cue."""
    for block in tokens.iter_text_blocks(batches):
        words = _tokenize(block)
        doc_stems = block["held"].flatten()
        stems = doc_stems.field("stem")
        doc_indices = words.owners
        in_cue = _stem_match_mask(words, stems.filter(doc_stems.field("is_cue")))
        positions = np.arange(len(doc_indices)) - words.offsets[doc_indices]
        can_split = (positions % _EXCERPT_TOKENS == 0) & ~(in_cue & np.roll(in_cue, 1))
        starts = np.flatnonzero(can_split | (positions % (8 * _EXCERPT_TOKENS) == 0))
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"].take(doc_indices[starts]),
                "start": positions[starts],
                "cued": np.logical_or.reduceat(_stem_match_mask(words, stems), starts),
                "tokens": tokens.to_list_array(
                    words.vocabulary.take(words.values), starts
                ),
                "tags": tokens.to_list_array(
                    in_cue & np.asarray(block["toxic"])[doc_indices], starts
                ),
            }
        )


def _fit_tagger(labelled_tokens: DataFrame, limits: TrainingLimits) -> crf.Tagger:
    """Fit the CRF tagger, dropping excerpts with nulls or mismatched token and tag counts."""
    non_null_sizes = [F.size(F.array_compact(name)) for name in ("tokens", "tags")]
    is_valid = F.least(*non_null_sizes) == F.greatest(F.size("tokens"), F.size("tags"))
    valid_excerpts = labelled_tokens.select("tokens", "tags").dropna().filter(is_valid)
    excerpts = bounded_sample(
        valid_excerpts, limits.max_excerpts, "tokens", "tags"
    ).toArrow()
    tags = np.asarray(excerpts["tags"].combine_chunks().flatten(), bool)
    return crf.fit_tagger(Tokens.of(excerpts["tokens"].combine_chunks()), tags)


def _build_score_features(words: Tokens, marginals: np.ndarray) -> np.ndarray:
    """Build per-text features: an intercept, and the total, density and peak of token toxicity.

    Marginals are squared so that the many small values in a long clean text do not accumulate.
    """
    total = words.sum_per_text(marginals**2)
    peak = np.zeros(len(words.lengths))
    np.maximum.at(peak, words.owners, marginals)
    density = 100 * total / (words.lengths + _EXCERPT_TOKENS)
    return np.column_stack(
        [np.ones_like(peak), np.log1p(total), np.log1p(density), peak]
    )


def _fit_score_weights(sample: DataFrame, tagger: crf.Tagger) -> np.ndarray:
    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in tokens.iter_text_blocks(batches):
            words = _tokenize(block)
            features = pa.array(
                list(_build_score_features(words, tagger.marginals(words)))
            )
            yield block.select(["doc_id", "toxic"]).append_column("evidence", features)

    features_df = sample.mapInArrow(
        extract_features, "doc_id bigint, toxic boolean, evidence array<double>"
    )
    rows = sorted(features_df.collect())
    # Always include an empty text as a non-toxic training example.
    features = np.array([[1.0, 0, 0, 0], *(row["evidence"] for row in rows)])
    toxic = np.array([False, *(row["toxic"] for row in rows)])

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights
        loss = np.logaddexp(0, logits).sum() - logits[toxic].sum()
        return loss, (sigmoid(logits) - toxic) @ features

    return minimize(loss_and_gradient, features.shape[1], penalty=0.1)


def _extract_toxic_spans(
    text: pa.Scalar, marginals: np.ndarray
) -> list[tuple[int, int, float]]:
    is_toxic = marginals > 0.5
    if not is_toxic.any():
        return []
    token_spans = [match.span() for match in _TOKEN_PATTERN.finditer(text.as_py())]
    runs = np.flatnonzero(np.diff(is_toxic, prepend=False, append=False)).reshape(-1, 2)
    return [
        (token_spans[start][0], token_spans[end - 1][1], marginals[start:end].max())
        for start, end in runs
    ]
