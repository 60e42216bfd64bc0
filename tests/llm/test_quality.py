"""Test text statistics against hand-computed values, trees against exhaustive search, and scores on held-out data."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import random_words, table, create_docs_with_edge_cases
from wordwing.llm.boosting import BoostingParams, Forest, fit_forest
from wordwing.llm.fitting import sigmoid
from wordwing.llm.quality import (
    compute_document_statistics,
    fit_quality_model,
    score_quality,
)
from wordwing.llm.text_statistics import STATISTICS, compute_statistics


def test_statistics_match_hand_computed_values():
    text = "Él va.\n\nÉl va.\n 42, #### \n"
    rows = compute_statistics(pa.array(["", text, "va. Él va."]))
    assert (
        not rows[0].any() and (rows[1] == compute_statistics(pa.array([text]))[0]).all()
    )
    assert dict(zip(STATISTICS, rows[1])) == pytest.approx(
        {
            "n_words": 6,
            "word_length": 17 / 6,
            "word_length_spread": np.std([2, 3, 2, 3, 3, 4]),
            "capital_share": 2 / 17,
            "letter_share": 6 / 17,
            "digit_share": 2 / 17,
            "stop_share": 2 / 17,
            "comma_share": 1 / 17,
            "symbol_share": 4 / 17,
            "short_word_share": 5 / 6,
            "letterless_word_share": 2 / 6,
            "distinct_word_share": 4 / 6,
            "top_word_share": 2 / 6,
            "word_entropy": np.log2(3) * 4 / 6 + np.log2(6) * 2 / 6,
            "repeated_2gram_share": 1 / 5,
            "repeated_5gram_share": 0,
            "words_per_line": 2,
            "repeated_line_share": 1 / 3,
            "finished_line_share": 2 / 3,
        }
    )


def make_xor_dataset(n_rows, seed):
    rows = np.random.default_rng(seed).normal(size=(n_rows, 4))
    return rows, ((rows[:, 0] > 0.3) ^ (rows[:, 2] > -0.2)).astype(float)


def test_forest_learns_xor_and_matches_reference_traversal():
    forest = Forest.from_json(fit_forest(*make_xor_dataset(3000, seed=1)).to_json())
    rows, labels = make_xor_dataset(300, seed=2)

    def traverse_tree(row, features, thresholds, leaves):
        node = 0
        while node < len(features):
            node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
        return leaves[node - len(features)]

    trees = list(zip(forest.features, forest.thresholds, forest.leaves))
    expected_logits = [
        forest.prior + sum(traverse_tree(row, *tree) for tree in trees) for row in rows
    ]
    assert forest.predict(rows) == pytest.approx(sigmoid(np.array(expected_logits)))
    assert np.mean((forest.predict(rows) > 0.5) == labels) > 0.97


def test_first_split_maximizes_gain():
    rows, labels = make_xor_dataset(100, seed=3)
    stump = fit_forest(
        rows, labels, BoostingParams(n_trees=1, depth=1, min_leaf_rows=1)
    )
    prior_prob = sigmoid(stump.prior)

    def compute_gain(left_mask):
        sides = labels[left_mask], labels[~left_mask]
        return sum(
            (prior_prob - s).sum() ** 2 / (len(s) * prior_prob * (1 - prior_prob) + 1)
            for s in sides
        )

    best_gain = max(
        compute_gain(column <= value) for column in rows.T for value in column
    )
    assert compute_gain(
        rows[:, stump.features[0, 0]] <= stump.thresholds[0, 0]
    ) == pytest.approx(best_gain)


def test_model_separates_junk_from_prose_in_unlabelled_documents(
    spark, in_small_pieces
):
    rng = random.Random(4)
    # Synthetic low-quality text: a single repeated word, appended symbols, and all caps.
    transforms = [lambda w: w[:1] * len(w), lambda w: [x + "#$" for x in w]]
    transforms += [lambda w: map(str.upper, w), *[list] * 3]
    texts = [
        " ".join(transforms[n % 6](random_words(rng, rng.randrange(20, 80))))
        for n in range(360)
    ]
    docs, texts = create_docs_with_edge_cases(spark, texts)
    labels = [(n, int(n % 6 >= 3)) for n in range(240)] + [
        (3, 1),
        (4, None),
        (None, 0),
        (999, 0),
    ]
    model = fit_quality_model(docs, table(spark, "labels", labels), max_documents=200)
    scores = dict(score_quality(docs, model).collect())
    assert scores.keys() == texts.keys() and all(
        0 < score < 1 for score in scores.values()
    )
    assert all((scores[n] >= 0.7) == (n % 6 >= 3) for n in range(240, 360))
    assert scores[-1] == scores[-2] == scores[-3]
    refitted_model = fit_quality_model(
        docs.repartition(4), table(spark, "labels", labels[::-1]), 200
    )
    assert refitted_model.to_json() == model.to_json()


def test_handles_empty_inputs_and_single_class_labels(spark, no_documents):
    docs = table(spark, "documents", [(1, "a"), (2, None)])
    empty_labels = table(spark, "labels", [])
    model = fit_quality_model(docs, empty_labels)
    assert dict(score_quality(docs, model).collect()) == pytest.approx({1: 0.5, 2: 0.5})
    single_class_model = fit_quality_model(
        docs, table(spark, "labels", [(1, 1), (2, 1)])
    )
    assert score_quality(docs, single_class_model).filter("score >= 0.7").count() == 2
    assert score_quality(
        no_documents, fit_quality_model(no_documents, empty_labels)
    ).isEmpty()
    assert compute_document_statistics(no_documents).isEmpty()
