"""Licence detection: classify paragraphs by licence family and confirm matches with templates.

The classifier is a one-vs-rest logistic regression on sparse word n-grams. It scores each candidate
family of a paragraph (see ``licence_claims``), so a paragraph may have several labels. It is
trained on grants and licence passages, against an *unknown* class of denials, mentions, short
fragments, hard negatives and paragraphs sampled from the corpus. Probabilities are calibrated on
held-out templates. A prediction is confirmed if a template of its family aligns with it in order.

A paragraph ends at a blank line, or at a line break that follows the end of a sentence. Matching
ignores case and punctuation. The scan reports which licences a text states, not which uses are
permitted. Each text is loaded whole in one task, however long. Empty input produces no rows.
"""

import random
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordwing.functions.numeric import sums
from wordwing.llm import licence_notices as notices
from wordwing.llm import tokens
from wordwing.llm.corpus import document_texts
from wordwing.llm.fitting import bounded_sample, minimize, bounded_sample_large, sigmoid
from wordwing.llm.licence_claims import KINDS, Claim, ClaimExtractor
from wordwing.llm.licence_notices import ALL_RIGHTS_RESERVED, UNKNOWN, LicenceFamily
from wordwing.llm.tokens import Tokens
from wordwing.plans.skew import join_on_unique_keys

_PARAGRAPH_END_PATTERN = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*\n)"
_EXAMPLES_PER_TEMPLATE = 24
_N_FOLDS = 5

_NOTICES_SCHEMA = (
    "doc_id bigint, paragraph bigint, family string, probability double, similarity double,"
    " n_aligned bigint, template string"
)


@dataclass(frozen=True)
class LicenceModel:
    """A fitted classifier: a claim extractor (``reader``) and log-odds ``weights`` per n-gram.

    ``calibration`` maps each kind of claim to the scale and shift applied to its log odds.
    """

    reader: ClaimExtractor
    weights: dict[str, float]
    calibration: dict[str, tuple[float, float]]

    def probability(self, claim: Claim) -> float:
        """Return the probability that a claim is true rather than in the unknown class."""
        scale, shift = self.calibration[claim.grams[0]]
        return float(sigmoid(scale * _log_odds(claim.grams, self.weights) + shift))


class _TrainingExample(NamedTuple):
    grams: list[str]
    holds: bool
    # Cross-validation fold. Examples from the same sentence template are held out together.
    fold: int | None = None


def fit_licence_model(
    docs: DataFrame,
    catalogue: Mapping[str, LicenceFamily] = notices.CATALOGUE,
    max_paragraphs: int = 2000,
    seed: int = 0,
) -> LicenceModel:
    """Train on the ``catalogue``, with up to ``max_paragraphs`` of ``docs`` as negatives."""
    extractor = ClaimExtractor(catalogue)
    rng = random.Random(seed)
    examples = [
        *_generate_template_examples(extractor, catalogue, rng),
        *_generate_quoted_examples(extractor, catalogue, rng),
        *_sample_negative_examples(extractor, docs, max_paragraphs),
    ]
    held_out = {kind: [] for kind in KINDS}
    for fold in range(_N_FOLDS):
        weights = _fit_weights(
            [example for example in examples if example.fold != fold]
        )
        for ngrams, label, _ in (
            example for example in examples if example.fold == fold
        ):
            held_out[ngrams[0]].append((_log_odds(ngrams, weights), label))
    calibration = {kind: _fit_calibration(held_out[kind]) for kind in KINDS}
    return LicenceModel(extractor, _fit_weights(examples), calibration)


def find_notices(
    docs: DataFrame,
    model: LicenceModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Find the licence claims in each paragraph that score at least ``min_probability``.

    Returns ``doc_id``, ``paragraph`` (zero-based), ``family``, ``probability``, the best-matching
    ``template``, the count (``n_aligned``) and fraction (``similarity``) of its words that align,
    and ``confirmed``, which is true if the similarity is at least ``min_similarity``. Licences
    outside the known families are labelled "unknown".
    """
    return _find_notices(document_texts(docs), model, min_probability, min_similarity)


def scan_licences(
    docs: DataFrame,
    model: LicenceModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Aggregate the results of ``find_notices`` to one row per document.

    Returns ``doc_id``, its ``licence``, that licence's maximum ``probability``, the sorted
    confirmed ``families``, and the number of unconfirmed predictions (``n_unconfirmed``). The
    licence is the family with the most aligned words across distinct templates, so a licence's text
    outranks other licences that it cites. Any grant takes precedence over a reservation of rights,
    and ties are broken by name. If no notice is confirmed, as for a null or empty text, the licence
    is "unknown" and the probability is null. Input is read with ``corpus.document_texts``; other
    columns are ignored.
    """
    texts = document_texts(docs)
    confirmed = F.col("confirmed")
    family = F.col("family")
    rank_key = F.struct(
        family == ALL_RIGHTS_RESERVED, -F.col("n_aligned"), "family", "probability"
    )
    confirmed_families = F.collect_set(F.when(confirmed & (family != UNKNOWN), family))
    doc_summaries = (
        _find_notices(texts, model, min_probability, min_similarity)
        .groupBy("doc_id", "family", "confirmed", "template")
        .agg(
            *(F.max(c).alias(c) for c in ("probability", "n_aligned")),
            F.count("*").alias("n"),
        )
        .groupBy("doc_id", "family", "confirmed")
        .agg(F.max("probability").alias("probability"), *sums("n_aligned", "n"))
        .groupBy("doc_id")
        .agg(
            F.min(F.when(confirmed, rank_key)).alias("best"),
            F.sort_array(confirmed_families).alias("families"),
            F.sum(F.when(~confirmed, F.col("n"))).alias("n_unconfirmed"),
        )
    )
    return join_on_unique_keys(
        texts.select("doc_id"), doc_summaries, ["doc_id"], "left"
    ).select(
        "doc_id",
        F.coalesce("best.family", F.lit(UNKNOWN)).alias("licence"),
        "best.probability",
        F.coalesce("families", F.array()).alias("families"),
        F.coalesce("n_unconfirmed", F.lit(0)).alias("n_unconfirmed"),
    )


def _find_notices(
    texts: DataFrame, model: LicenceModel, min_probability: float, min_similarity: float
) -> DataFrame:
    def classify_paragraph(paragraph: str) -> list[tuple]:
        """Return a paragraph's notices, dropping reservations of rights if a grant is confirmed."""
        scored = (
            (claim, model.probability(claim))
            for claim in model.reader.claims(paragraph)
        )
        matches = [
            (c.family, p, *c.best_template()) for c, p in scored if p >= min_probability
        ]
        grants = [notice for notice in matches if notice[0] != ALL_RIGHTS_RESERVED]
        return (
            grants if any(notice[2] >= min_similarity for notice in grants) else matches
        )

    def classify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in tokens.iter_text_blocks(batches):
            candidates = zip(
                *block.take(model.reader.may_claim(block["text"])).to_pydict().values()
            )
            if rows := [
                (*key, *notice)
                for *key, text in candidates
                for notice in classify_paragraph(text)
            ]:
                yield pa.record_batch(
                    list(map(list, zip(*rows))), _NOTICES_SCHEMA.split()[::2]
                )

    predictions = _split_paragraphs(texts).mapInArrow(classify_batches, _NOTICES_SCHEMA)
    return predictions.withColumn("confirmed", F.col("similarity") >= min_similarity)


def _split_paragraphs(texts: DataFrame) -> DataFrame:
    paragraphs = F.posexplode(F.split("text", _PARAGRAPH_END_PATTERN)).alias(
        "paragraph", "text"
    )
    return texts.select("doc_id", paragraphs)


def _generate_template_examples(
    extractor: ClaimExtractor,
    catalogue: Mapping[str, LicenceFamily],
    rng: random.Random,
) -> Iterator[_TrainingExample]:
    """Yield grants, denials and mentions with random licence names, plus the hard negatives."""
    name_groups = [family.names for family in catalogue.values()]
    name_groups = list(
        filter(
            None, name_groups + [family.short_names for family in catalogue.values()]
        )
    )

    def fill_template(
        template: str, label: bool, index: int
    ) -> Iterator[_TrainingExample]:
        names = (
            rng.choice(rng.choice(name_groups)) + rng.choice(notices.VERSION_SUFFIXES)
            for _ in range(2)
        )
        extract_claims = extractor.namings if "{0}" in template else extractor.claims
        for claim in extract_claims(template.format(*names)):
            yield _TrainingExample(claim.grams, label, index % _N_FOLDS)

    for _ in range(_EXAMPLES_PER_TEMPLATE if name_groups else 0):
        for index, template in enumerate(
            notices.GRANT_TEMPLATES + notices.MENTION_TEMPLATES + notices.HARD_NEGATIVES
        ):
            yield from fill_template(
                template, template in notices.GRANT_TEMPLATES, index
            )
        for index, predicate in enumerate(notices.PREDICATES):
            subject = rng.choice(notices.SUBJECTS)
            placeholder = rng.choice(["{0}", "the {0}"])
            for negation in ("", rng.choice(notices.NEGATIONS)):
                template = f"{subject} is {negation} {predicate} {placeholder}."
                yield from fill_template(template, not negation, index)


def _generate_quoted_examples(
    extractor: ClaimExtractor,
    catalogue: Mapping[str, LicenceFamily],
    rng: random.Random,
) -> Iterator[_TrainingExample]:
    """Yield passage excerpts, labelled positive only for a long excerpt and its own family."""
    for name, family in catalogue.items():
        for words in [
            passage.split() for passage in family.passages
        ] * _EXAMPLES_PER_TEMPLATE:
            long_size = rng.randint(
                min(len(words), max(len(words) // 2, 8)), len(words)
            )
            for size in (long_size, min(rng.randint(3, 5), len(words) - 1)):
                start = rng.randint(0, len(words) - size)
                for claim in extractor.quotations(
                    " ".join(words[start : start + size])
                ):
                    label = size == long_size and claim.family == name
                    yield _TrainingExample(claim.grams, label, rng.randrange(_N_FOLDS))


def _sample_negative_examples(
    extractor: ClaimExtractor, docs: DataFrame, max_paragraphs: int
) -> list[_TrainingExample]:
    """Sample paragraphs of any length, taking each one's first claim with no similar template."""

    def is_unmatched(claim: Claim) -> bool:
        return claim.best_template()[0] < 0.5

    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in tokens.iter_text_blocks(batches):
            texts = block["text"].take(extractor.may_claim(block["text"])).to_pylist()
            unmatched = (filter(is_unmatched, extractor.claims(text)) for text in texts)
            ngrams = [
                claim.grams for claims in unmatched for claim in islice(claims, 1)
            ]
            yield pa.record_batch({"grams": pa.array(ngrams, pa.list_(pa.string()))})

    texts = document_texts(docs)
    sampled_ids = F.broadcast(
        bounded_sample_large(texts.select("doc_id"), max_paragraphs, "doc_id")
    )
    features = _split_paragraphs(texts.join(sampled_ids, "doc_id")).mapInArrow(
        extract_ngrams, "grams array<string>"
    )
    sample = bounded_sample(features.distinct(), max_paragraphs, "grams")
    return [_TrainingExample(row.grams, False) for row in sample.collect()]


def _log_odds(ngrams: list[str], weights: dict[str, float]) -> float:
    return sum(weights.get(ngram, 0) for ngram in ngrams)


def _log_loss(log_odds: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the log loss and its gradient with respect to the log odds."""
    return (
        np.logaddexp(0, log_odds).sum() - log_odds[labels].sum(),
        sigmoid(log_odds) - labels,
    )


def _fit_weights(examples: Sequence[_TrainingExample]) -> dict[str, float]:
    features = Tokens.of([example.grams for example in examples])
    row_indices = features.owners
    labels = np.array([example.holds for example in examples], bool)

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        value, errors = _log_loss(
            np.bincount(row_indices, weights[features.values]), labels
        )
        return value, np.bincount(features.values, errors[row_indices])

    weights = minimize(loss, len(features.vocabulary), penalty=1.0)
    return dict(zip(features.vocabulary.to_pylist(), weights.tolist()))


def _fit_calibration(held_out: list[tuple[float, bool]]) -> tuple[float, float]:
    """Fit the log-odds scale and shift on held-out examples using Platt scaling (Platt, 1999)."""
    log_odds, labels = np.reshape(held_out, (-1, 2)).T

    def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        value, errors = _log_loss(log_odds * (1 + params[0]) + params[1], labels > 0)
        return value, np.array([np.sum(errors * log_odds), errors.sum()])

    scale_delta, shift = minimize(loss, 2, penalty=1.0)
    return 1 + scale_delta, shift
