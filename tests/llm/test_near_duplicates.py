"""Tests for near-duplicate clustering and connected components, using an all-pairs reference."""

import random
from itertools import combinations, pairwise

import pytest

from tests.compare import assert_rows
from tests.llm.samples import (
    random_words,
    create_padded_df,
    create_docs_with_edge_cases,
)
from wordwing.llm import minhash, near_duplicates
from wordwing.llm.components import connected_components
from wordwing.llm.minhash import SimilarityConfig
from wordwing.llm.near_duplicates import cluster_near_duplicates


def brute_force_duplicate_groups(texts, width):
    shingles = {}
    for doc_id, text in texts.items():
        words = text.encode().lower().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        n_shared = len(shingles[a] & shingles[b])
        if n_shared and 100 * n_shared >= 80 * (
            len(shingles[a]) + len(shingles[b]) - n_shared
        ):
            groups.update(dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b]))
    return [
        (d, len(shingles[d]), min(groups[d]), min(groups[d]) == d) for d in shingles
    ]


def check(spark, word_lists, width):
    docs, texts = create_docs_with_edge_cases(
        spark, [" ".join(words) for words in word_lists]
    )
    clusters_df = cluster_near_duplicates(docs, SimilarityConfig(shingle_words=width))
    assert_rows(clusters_df, brute_force_duplicate_groups(texts, width))


def test_threshold_is_inclusive_and_short_texts_form_one_shingle(spark):
    rng = random.Random(0)
    at_threshold = random_words(rng, 104)
    below_threshold = random_words(rng, 104)
    short_texts = [["Hi", "there"], ["hI\n", "THERE"], ["there", "hi"], ["É"], ["é"]]
    check(
        spark,
        [
            at_threshold,
            at_threshold[:84],
            below_threshold,
            below_threshold[:83],
            *short_texts,
        ],
        width=5,
    )


@pytest.mark.usefixtures("in_small_pieces")
def test_large_clusters_chains_and_near_misses_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_FEW_OUTSIDERS", (8, 16))
    rng = random.Random(1)
    base = random_words(rng, 100)
    template = random_words(rng, 100)
    chain_words = random_words(rng, 200)
    near_copies = [base[:n] + random_words(rng, 1) + base[n + 1 :] for n in range(60)]
    near_misses = [
        template + random_words(rng, rng.randrange(10, 25)) for _ in range(40)
    ]
    chain = [chain_words[start : start + 80] for start in range(0, 120, 8)]
    texts = [*near_copies, *near_misses, *chain, *[base] * 30]
    rng.shuffle(texts)
    check(spark, texts, width=2)


def test_candidate_pair_count_grows_linearly_for_near_misses(spark, monkeypatch):
    n_compared = spark.sparkContext.accumulator(0)
    generate_pairs = minhash._meetings
    pair_counts = []

    def generate_and_count_pairs(postings):
        for pairs in generate_pairs(postings):
            n_compared.add(pairs.shape[1])
            yield pairs

    monkeypatch.setattr(minhash, "_meetings", generate_and_count_pairs)
    template = " ".join(random_words(random.Random(3), 100))
    for size in (1000, 2000):
        texts = [
            " ".join([template, *(f"{n}.{i}" for i in range(16))]) for n in range(size)
        ]
        docs, n_compared.value = (
            create_docs_with_edge_cases(spark, [*texts, f"{texts[7]} more"])[0],
            0,
        )
        clusters_df = cluster_near_duplicates(docs, SimilarityConfig(shingle_words=2))
        assert_rows(
            clusters_df.filter("not kept").select("doc_id", "component_id"), [(size, 7)]
        )
        pair_counts.append(n_compared.value)
    assert pair_counts[1] < 2.5 * pair_counts[0] < 1000**2 / 2


def test_empty_input_returns_no_rows(no_documents):
    assert cluster_near_duplicates(no_documents).collect() == []


def test_min_matches_is_derived_from_miss_rate():
    assert (
        SimilarityConfig(percent=50, n_coordinates=4, miss_rate=5 / 16).min_matches == 2
    )
    assert SimilarityConfig(percent=100).min_matches == 128
    with pytest.raises(ValueError, match="too few coordinates"):
        SimilarityConfig(n_coordinates=4)


def test_path_and_star_graphs_each_form_one_component(spark):
    path = random.Random(2).sample(range(-20, 20), 40)
    edges = [(max(pair), min(pair)) for pair in pairwise(path)] + [
        (99, n) for n in range(50, 60)
    ]
    expected = [(n, -20) for n in range(-19, 20)] + [
        (n, 50) for n in (*range(51, 60), 99)
    ]
    assert_rows(
        connected_components(create_padded_df(spark, "high long, low long", edges)),
        expected,
    )
