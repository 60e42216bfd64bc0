"""Test Shapley values against all feature permutations, and threshold reports against direct counts."""

import random
from itertools import permutations

import numpy as np
import pytest

from tests.compare import assert_rows
from tests.llm.samples import (
    random_words,
    create_padded_df,
    table,
    create_docs_with_edge_cases,
)
from wordwing.llm import queries
from wordwing.llm.attribution import shapley_values
from wordwing.llm.boosting import BoostingParams, Forest, fit_forest
from wordwing.llm.quality_review import explain_rejections, threshold_report
from wordwing.llm.text_statistics import STATISTICS


def test_shapley_values_equal_mean_marginal_contribution():
    rows = np.random.default_rng(2).integers(0, 6, (500, 5)).astype(np.float32)
    labels = ((rows[:, 0] > 2) ^ (rows[:, 1] + rows[:, 2] > 3)) | (rows[:, 3] == 4)
    forest = fit_forest(rows, labels.astype(float), BoostingParams(n_trees=12))
    baseline = rows[0]
    orderings = list(permutations(range(5)))
    expected = np.zeros(rows.shape)

    def predict_log_odds(feature_subset):
        probs = forest.predict(
            np.where(np.isin(range(5), feature_subset), rows, baseline)
        )
        return np.log(probs / (1 - probs))

    for ordering in orderings:
        contributions = np.diff(
            [predict_log_odds(ordering[:n]) for n in range(6)], axis=0
        )
        expected[:, ordering] += contributions.T / len(orderings)
    assert np.abs(expected).max() > 1
    assert shapley_values(forest, rows, baseline) == pytest.approx(expected, abs=1e-9)


def test_rejections_report_most_influential_statistic(spark, no_documents):
    features = np.array(
        [[STATISTICS.index(name)] for name in ("n_words", "capital_share")]
    )
    model = Forest(
        2.0, features, np.array([[5.0], [0.5]]), np.array([[-4.0, 0], [0, -6.0]])
    )
    rng = random.Random(1)
    docs, _ = create_docs_with_edge_cases(
        spark, ["ALL LOUD", *(" ".join(random_words(rng, 30)) for _ in range(9))]
    )
    explained_df = explain_rejections(docs, model)
    short_doc_rows = [
        (-n, "n_words", size, 30, -4, 0) for n, size in enumerate([0, 0, 0, 3, 1, 1], 1)
    ]
    effect_columns = "effects.n_words", "effects.capital_share"
    actual_df = explained_df.select(
        "doc_id", "reason", "value", "usual", *effect_columns
    )
    assert sorted(actual_df.collect()) == sorted(
        [(0, "capital_share", 1, 0, -4, -6), *short_doc_rows]
    )
    assert (
        explain_rejections(docs, model, threshold=1).filter("usual = 0").count() == 17
    )
    assert explain_rejections(no_documents, model).isEmpty()


def test_threshold_report_matches_direct_counts(spark):
    scores = dict(enumerate([0.0, 0.29, 0.57, 0.57, 0.5699, 0.7, 0.99]))
    mean_labels = {1: 0, 2: 1, 4: 0.5, 6: 1}
    label_rows = [(1, 0), (2, 1), (4, 1), (4, 0), (5, None), (6, 1), (None, 1), (99, 1)]
    scores_df = create_padded_df(
        spark, "doc_id bigint, score double", [*scores.items(), (8, None)]
    )
    expected = []
    for threshold in (step / 100 for step in range(101)):
        kept_labels = [
            mean_labels.get(doc_id)
            for doc_id, score in scores.items()
            if score >= threshold
        ]
        known_labels = [label for label in kept_labels if label is not None]
        precision = sum(known_labels) / len(known_labels) if known_labels else None
        expected.append(
            (threshold, len(kept_labels), precision, sum(known_labels) / 2.5)
        )
    assert_rows(
        threshold_report(scores_df, table(spark, "labels", label_rows)), expected
    )
    empty_input_report = threshold_report(
        scores_df.limit(0), table(spark, "labels", []), n_steps=1
    )
    assert_rows(empty_input_report, [(0.0, 0, None, None), (1.0, 0, None, None)])


def test_review_queries_are_consistent_with_quality_scores(spark, sample_dir):
    scores = queries.quality_scores(spark, sample_dir).collect()
    rejected = [(row.doc_id, row.score) for row in scores if not row.predicted]
    assert_rows(
        queries.quality_rejections(spark, sample_dir).select("doc_id", "score"),
        rejected,
    )
    metrics = (
        queries.quality_thresholds(spark, sample_dir).filter("threshold = 0.7").first()
    )
    assert (
        metrics.n_kept == len(scores) - len(rejected)
        and min(metrics.precision, metrics.recall) > 0.9
    )
