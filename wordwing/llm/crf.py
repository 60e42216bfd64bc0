"""A linear-chain conditional random field (CRF) that tags each token as inside or outside a span.

A tag sequence's score is the sum of the feature weights of its inside tokens, plus ``coupling`` for
each pair of adjacent inside tokens. With two tags, this one parameter can express any transition
matrix. A token's features are its word, its stems, its two neighbours and its two bigrams.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wordwing.llm.fitting import minimize
from wordwing.llm.tokens import Tokens, lengths_to_offsets

STEM_LENGTHS = (4, 5, 6, 7)

# Each template is (token offset, prefix length). Offset 0 is the token itself; None is the whole word.
_FEATURE_TEMPLATES = (
    (0, None),
    *((0, length) for length in STEM_LENGTHS),
    (-1, None),
    (1, None),
)
# Clip scores here, well past where probabilities saturate, so that products of odds stay finite.
_SATURATION_LIMIT = 100.0


@dataclass(frozen=True)
class Tagger:
    """A fitted CRF, with the known word ``forms`` and their ``weights`` for each feature template.

    The last two weight arrays are for the first and second word of the known bigrams in ``pairs``.
    """

    forms: list[pa.Array]
    pairs: pa.Array
    weights: list[np.ndarray]
    bias: float
    coupling: float

    def marginals(self, words: Tokens) -> np.ndarray:
        """Return the probability that each token is inside a span."""
        features = _extract_features(words, self.forms, self.pairs)
        same_text = _same_text_mask(words)
        scores = self.bias + sum(
            _shift_within_text(np.append(weights, 0)[ids], shift, same_text)
            for (shift, ids), weights in zip(features, self.weights)
        )
        return forward_backward(scores, self.coupling, same_text)[0]


def fit_tagger(words: Tokens, tags: np.ndarray, penalty: float = 0.3) -> Tagger:
    """Fit a tagger by maximising the likelihood of ``tags``, which are true for tokens inside a span.

    A bigram becomes a feature if it occurs inside a span more than once.
    """
    forms = [_word_forms(words, length).unique() for _, length in _FEATURE_TEMPLATES]
    same_text = _same_text_mask(words)
    pair_starts = np.flatnonzero(tags[1:] & tags[:-1] & same_text)
    codes, counts = np.unique_counts(
        _encode_bigrams(_lookup_form_ids(words, None, forms[0]), same_text)[pair_starts]
    )
    bigrams = pa.array(codes[counts > 1])
    offsets = lengths_to_offsets([*map(len, forms), len(bigrams), len(bigrams)])
    # Out-of-vocabulary features map to an extra weight that is fixed at 0.
    features = [
        (shift, np.where(local_ids < 0, offsets[-1], offset + local_ids))
        for (shift, local_ids), offset in zip(
            _extract_features(words, forms, bigrams), offsets
        )
    ]
    n_inside_pairs = len(pair_starts)

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        bias, coupling = weights[-2:]
        scores = bias + sum(
            _shift_within_text(weights[ids], shift, same_text)
            for shift, ids in features
        )
        marginals, expected_inside_pairs, log_partition = forward_backward(
            scores, coupling, same_text
        )
        errors = marginals - tags
        gradient = np.zeros_like(weights)
        for shift, ids in features:
            gradient += np.bincount(
                ids, _shift_within_text(errors, -shift, same_text), len(weights)
            )
        gradient[-3:] = 0, errors.sum(), expected_inside_pairs - n_inside_pairs
        gold_score = (
            np.minimum(scores[tags], _SATURATION_LIMIT).sum()
            + min(coupling, _SATURATION_LIMIT) * n_inside_pairs
        )
        return log_partition - gold_score, gradient

    *weights, (_, bias, coupling) = np.split(
        minimize(loss_and_gradient, offsets[-1] + 3, penalty), offsets[1:]
    )
    return Tagger(forms, bigrams, weights, bias, coupling)


def forward_backward(
    scores: np.ndarray, coupling: float, same_text: np.ndarray
) -> tuple[np.ndarray, float, float]:
    """Return token marginals, the expected count of adjacent inside pairs and the log partition function.

    ``same_text[i]`` is true if tokens ``i`` and ``i + 1`` belong to the same text.
    """
    odds = np.exp(np.clip(scores, -_SATURATION_LIMIT, _SATURATION_LIMIT))
    transitions = np.where(same_text, np.exp(min(coupling, _SATURATION_LIMIT)), 1.0)
    forward = _forward_pass(odds, transitions)
    backward = _forward_pass(odds[::-1], transitions[::-1])[::-1]
    posterior_odds = forward * backward / odds
    pair_marginals = transitions * forward[:-1] * backward[1:]
    pair_marginals /= 1 + forward[:-1] + backward[1:] + pair_marginals
    return (
        posterior_odds / (1 + posterior_odds),
        pair_marginals[same_text].sum(),
        np.log1p(forward).sum(),
    )


def _forward_pass(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the odds that each token is inside a span, given the tokens up to and including it.

    The recurrence is vectorised over all tokens, then reapplied to the successor of each token that
    changed. This converges to the sequential result in a few iterations, because a token's influence
    decays quickly.
    """
    forward = odds.copy()
    changed = np.arange(len(transitions))
    while len(changed):
        prev_odds = forward[changed]
        successors = changed + 1
        updated = (
            odds[successors] * (1 + transitions[changed] * prev_odds) / (1 + prev_odds)
        )
        has_changed = np.abs(updated - forward[successors]) > 1e-12 * updated
        forward[successors] = updated
        changed = successors[has_changed & (successors < len(transitions))]
    return forward


def _extract_features(
    words: Tokens, forms: list[pa.Array], bigrams: pa.Array
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each template's token offset and per-token feature ids, with -1 for unknown features."""
    word_ids = _lookup_form_ids(words, None, forms[0])
    for (shift, length), known_forms in zip(_FEATURE_TEMPLATES, forms):
        yield shift, (
            _lookup_form_ids(words, length, known_forms) if length else word_ids
        )
    bigram_ids = (
        pc.index_in(_encode_bigrams(word_ids, _same_text_mask(words)), bigrams)
        .fill_null(-1)
        .to_numpy()
    )
    yield from ((0, bigram_ids), (-1, bigram_ids))


def _lookup_form_ids(
    words: Tokens, length: int | None, known_forms: pa.Array
) -> np.ndarray:
    return (
        pc.index_in(_word_forms(words, length), known_forms)
        .fill_null(-1)
        .to_numpy()[words.values]
    )


def _encode_bigrams(word_ids: np.ndarray, same_text: np.ndarray) -> np.ndarray:
    """Pack each token's word id and the next one into an integer; negative if either is missing."""
    codes = np.full(len(word_ids), -1)
    codes[:-1] = np.where(
        same_text, word_ids[:-1].astype(np.int64) << 32 | word_ids[1:], -1
    )
    return codes


def _word_forms(words: Tokens, length: int | None) -> pa.Array:
    lowercased = pc.utf8_lower(words.vocabulary)
    return pc.utf8_slice_codeunits(lowercased, 0, length) if length else lowercased


def _same_text_mask(words: Tokens) -> np.ndarray:
    return np.diff(words.owners) == 0


def _shift_within_text(
    values: np.ndarray, shift: int, same_text: np.ndarray
) -> np.ndarray:
    """Return the previous (-1) or next (1) token's value for each token, or 0 at a text boundary."""
    if not shift:
        return values
    shifted = np.zeros(len(values))
    if shift < 0:
        shifted[1:] = values[:-1] * same_text
    else:
        shifted[:-1] = values[1:] * same_text
    return shifted
