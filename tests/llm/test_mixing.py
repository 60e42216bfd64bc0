"""Tests for source mixing with capped water-filling, using hand-computed cases."""

import random
from collections import Counter
from itertools import cycle

import pytest

from tests.compare import assert_rows, collect_sorted_rows, fetch_sql_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    create_padded_df,
    table,
    split_words,
)
from tests.settings import LARGE_SCALE_CONF, session_settings
from wordwing.llm import queries
from wordwing.llm.mixing import MixConfig, assign_cyclic_weights, mix_sources, plan_mix

SOURCE_SIZES = {"a": 100, "b": 400, "": 1500, None: 2000}


def create_weights_df(spark, *pairs):
    return create_padded_df(spark, "source string, weight double", pairs)


@pytest.fixture(scope="module")
def docs(spark):
    """Documents of 1 to 9 words whose word counts per source sum to ``SOURCE_SIZES``."""
    rng, rows = random.Random(0), []
    for source, size in SOURCE_SIZES.items():
        for n_words in (rng.randint(1, 9) for _ in range(size // 10)):
            rows += [
                ("w " * n_words, "en", source),
                ("w\n" * (10 - n_words), None, source),
            ]
    return table(
        spark, "documents", [(doc_id, *row) for doc_id, row in enumerate(rows)]
    )


@pytest.fixture(scope="module")
def weights(spark):
    return create_weights_df(
        spark, ("a", 12), ("b", 1), ("b", 1), ("", 1), (None, 1), ("absent", 50)
    )


@pytest.mark.parametrize(
    "budget, targets",
    [
        (0.04, [120, 20, 10, 10]),
        (1, [200, 800, 1500, 1500]),
        (9, [200, 800, 3000, 4000]),
    ],
    ids=["no cap is reached", "one source's excess fills another", "all are capped"],
)
def test_sampled_sizes_are_within_half_a_document_of_targets(
    docs, weights, budget, targets
):
    rows = plan_mix(docs, weights, MixConfig(budget, max_epochs=2)).collect()
    sampled_sizes = Counter()
    expected = dict(zip(SOURCE_SIZES, targets))
    for row in rows:
        sampled_sizes[row.source] += row.size * row.repeats
        assert (row.source_size, row.target) == (
            SOURCE_SIZES[row.source],
            expected[row.source],
        )
        assert abs(row.repeats - row.target / row.source_size) < 1
    assert all(
        abs(sampled_sizes[source] - target) <= 4.5
        for source, target in expected.items()
    )


def test_mix_depends_on_seed_not_partitioning(spark, docs, weights, capsys):
    config = MixConfig(0.9, max_epochs=2.5)
    planned_df = plan_mix(docs, weights, config).select("doc_id", "repeats")
    with session_settings(spark, LARGE_SCALE_CONF):
        mix_df = mix_sources(docs.repartition(7), weights, config)
        expected = [
            (doc_id, n + 1)
            for doc_id, repeats in collect_sorted_rows(planned_df)
            for n in range(repeats)
        ]
        assert_rows(mix_df.select("doc_id", "epoch"), expected)
    assert mix_df.columns == [*docs.columns, "epoch"]
    reseeded_df = plan_mix(docs, weights, MixConfig(0.9, 2.5, seed=1)).select(
        "doc_id", "repeats"
    )
    assert collect_sorted_rows(reseeded_df) != collect_sorted_rows(planned_df)
    mix_df.explain()
    query_plan = capsys.readouterr().out
    assert not any(name in query_plan for name in ("Python", "Pandas", "Arrow"))


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    sources = ["", "Z", "a", chr(0xFFFD), "😀", None]
    docs = table(
        spark, "documents", [(n, "w", None, name) for n, name in enumerate(sources * 2)]
    )
    assert_rows(
        assign_cyclic_weights(docs, (5, 2, 1)), zip(sources, [5.0, 2.0, 1.0] * 2)
    )


def test_handles_edge_case_rows_and_sources_without_words_or_weight(
    spark, no_documents
):
    docs = table(
        spark,
        "documents",
        [*EDGE_CASE_ROWS, (1, None, None, "silent"), (2, "w", None, "x")],
    )
    weights = create_weights_df(spark, (None, 1), ("silent", 1), ("x", None))
    assert_rows(
        plan_mix(docs, weights, MixConfig(5, 2)).select("doc_id", "size", "repeats"),
        [
            (1, 0, 0),
            (2, 1, 0),
            *((n, len(split_words(text)), 2) for n, text in EDGE_CASE_TEXTS.items()),
        ],
    )
    assert plan_mix(no_documents, weights).collect() == []


def test_skips_oversized_documents_and_preserves_existing_epoch_column(spark):
    rows = [(n, "w " * (3000 if n < 3 else 10), None, "a") for n in range(103)]
    docs = table(spark, "documents", rows).withColumnRenamed("key", "Epoch")
    mix_df = mix_sources(
        docs, create_weights_df(spark, ("a", 1)), MixConfig(budget=0.0956)
    )
    assert_rows(mix_df.select("Epoch", "mix_epoch"), [("extra", 1)] * 96)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_source_mix_matches_reference_water_filling_and_approximates_targets(
    spark, data_root, scale
):
    docs = fetch_sql_rows(
        f"{data_root}/{scale}", "SELECT doc_id, source, text FROM documents"
    )
    source_by_doc_id = {doc_id: source for doc_id, source, _ in docs}
    sizes = Counter()
    for _, source, text in docs:
        sizes[source] += len(split_words(text))
    weights = dict(zip(sorted(sizes), cycle((5, 2, 1))))
    targets = {}
    while weights:
        level = (1.5 * sizes.total() - sum(targets.values())) / sum(weights.values())
        for source in [s for s in weights if level * weights[s] > 2 * sizes[s]] or list(
            weights
        ):
            targets[source] = min(level * weights.pop(source), 2 * sizes[source])

    mix_rows = queries.source_mix(spark, f"{data_root}/{scale}").collect()
    for source, target in targets.items():
        rows = [row for row in mix_rows if source_by_doc_id[row.doc_id] == source]
        assert all(
            row.target == pytest.approx(target) and row.repeats <= 2 for row in rows
        )
        gap = target - sum(row.taken for row in rows)
        candidate_sizes = [
            row.size for row in rows if row.repeats < target / sizes[source]
        ]
        assert all(abs(gap - size) >= abs(gap) for size in candidate_sizes)
