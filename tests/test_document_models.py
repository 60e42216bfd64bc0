"""Similarity, latent vectors, clusters and topics, against dense linear algebra and labels."""

import logging
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.compare import assert_rows, collect_sorted_rows, fetch_sql_rows
from tests.samples import append_rows, create_df, number_lines, write_text_files
from tests.settings import session_settings
from wordwing.jobs import models as jobs
from wordwing.models import latent, topics
from wordwing.models.term_matrix import TermMatrix
from wordwing.operators import index, similarity, vectors
from wordwing.plans import limits
from wordwing.queries import search
from wordwing.queries.index import INDEX_CTE, dump_path
from wordwing.sources.documents import parse_documents


def build_dense_tfidf(data_dir):
    """The line ids, the terms and the matrix of unit tf-idf vectors, all in sorted order."""
    sql = f"WITH {INDEX_CTE} SELECT line_id, term, tfidf FROM weights WHERE tfidf > 0"
    line_ids, terms, weights = zip(*fetch_sql_rows(data_dir, sql))
    line_ids, rows = np.unique(line_ids, return_inverse=True)
    terms, columns = np.unique(np.array(terms, object), return_inverse=True)
    matrix = np.zeros((len(line_ids), len(terms)))
    matrix[rows, columns] = weights
    return (
        line_ids.tolist(),
        terms.tolist(),
        matrix / np.linalg.norm(matrix, axis=1)[:, None],
    )


def made_up_word(number):
    return "w" + "".join(chr(ord("a") + int(digit)) for digit in f"{number:03}")


def cluster_purity(groups, labels):
    """The share of labelled documents that carry the commonest label of their group."""
    tallies = defaultdict(Counter)
    for line_id, group in groups.items():
        if line_id in labels:
            tallies[group][labels[line_id]] += 1
    n_right = sum(max(tally.values()) for tally in tallies.values())
    return n_right / sum(tally.total() for tally in tallies.values())


def check_similar_pairs(spark, data_dir):
    line_ids, _, matrix = build_dense_tfidf(data_dir)
    cosines = np.triu(matrix @ matrix.T, 1)
    truth = {
        (line_ids[a], line_ids[b]): cosines[a, b]
        for a, b in np.argwhere(cosines >= 0.7)
    }
    found = search.approx_similar_docs(spark, data_dir).collect()
    assert len({row[:2] for row in found}) == len(found) >= 0.9 * len(truth) > 0
    for one, other, cosine in found:
        assert cosine == pytest.approx(truth[one, other], abs=1e-12)


def test_similar_pairs_in_the_sample(spark, sample_dir):
    check_similar_pairs(spark, sample_dir)


@pytest.mark.usefixtures("as_if_huge")
def test_similar_pairs_among_many_copies(spark, awkward_dir):
    check_similar_pairs(spark, awkward_dir)


@pytest.mark.parametrize("band_width", [None, 4, 5, 6, 7])
def test_pairs_just_over_the_threshold_are_found(spark, band_width):
    # Each made-up pair shares 11 of its 14 words, which gives a cosine of about 0.74.
    words = map(made_up_word, range(10**6))
    lines = []
    for _ in range(300):
        shared = [next(words) for _ in range(11)]
        lines += [
            "id\t" + " ".join(shared + [next(words) for _ in range(3)])
            for _ in range(2)
        ]
    corpus = index.Corpus.of(
        parse_documents(create_df(spark, "doc_lines", number_lines(lines)))
    )
    pairs = similarity.find_similar_pairs(
        vectors.build_unit_vectors(corpus), 0.74, band_width=band_width
    )
    assert pairs.count() >= 285


def test_a_large_group_of_near_copies_is_paired_tile_by_tile(spark):
    words = map(made_up_word, range(10**6))
    shared = " ".join(next(words) for _ in range(60))
    lines = [f"id\t{shared * (n < 200)} {next(words)}" for n in range(800)]
    corpus = index.Corpus.of(
        parse_documents(create_df(spark, "doc_lines", number_lines(lines)))
    )
    with session_settings(spark, {limits.ROWS_PER_TASK_KEY: "8000"}):
        pairs = similarity.find_similar_pairs(
            vectors.build_unit_vectors(corpus)
        ).collect()
    assert len({pair[:2] for pair in pairs}) == len(pairs) >= 0.99 * 200 * 199 / 2


def check_latent_space(spark, data_dir, output):
    line_ids, terms, matrix = build_dense_tfidf(data_dir)
    documents = dict(
        jobs.reduce_dimensions(spark, dump_path(data_dir), output).collect()
    )
    weights = dict(spark.read.parquet(f"{output}/directions").collect())
    assert sorted(documents) == line_ids
    coordinates = np.array([documents[line_id] for line_id in line_ids])
    directions = np.array([weights[term] for term in terms])

    energies = np.linalg.eigvalsh(matrix @ matrix.T)[::-1][:20]
    used = np.arange(20) < (energies > 1e-9).sum()
    np.testing.assert_allclose(directions.T @ directions, np.diag(used), atol=1e-8)
    np.testing.assert_allclose(coordinates, matrix @ directions, atol=1e-8)
    assert np.square(coordinates).sum() >= 0.9 * energies.sum()


def test_latent_directions_are_orthonormal_and_nearly_the_best(
    spark, sample_dir, tmp_path
):
    with session_settings(spark, {limits.ROWS_PER_TASK_KEY: "1000"}):
        check_latent_space(spark, sample_dir, f"{tmp_path}/out")


def test_latent_vectors_are_padded_when_few_directions_exist(spark, tmp_path):
    lines = ["a\tcat dog"] * 400 + ["b\tbird cat bird", "c\tfish"] + ["d\tthe"] * 500
    append_rows(tmp_path, "doc_lines", number_lines(lines))
    check_latent_space(spark, str(tmp_path), f"{tmp_path}/out")


def test_documents_are_nearest_their_own_cluster(spark, awkward_dir, tmp_path):
    line_ids, _, matrix = build_dense_tfidf(awkward_dir)
    clustered = jobs.cluster_documents(spark, dump_path(awkward_dir), f"{tmp_path}/out")
    members = dict(clustered.collect())
    assert sorted(members) == line_ids and set(members.values()) <= set(range(12))
    numbers, own = np.unique(
        [members[line_id] for line_id in line_ids], return_inverse=True
    )
    sums = np.eye(len(numbers))[own].T @ matrix
    nearest = (matrix @ sums.T / np.linalg.norm(sums, axis=1)).argmax(axis=1)
    assert (nearest == own).mean() >= 0.9

    described = spark.read.parquet(f"{tmp_path}/out/clusters").collect()
    assert {row.cluster: row.n_documents for row in described} == Counter(
        members.values()
    )
    assert all(row.leading_terms for row in described)


def test_clusters_recover_the_editors_topics(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.1"
    members = dict(
        jobs.cluster_documents(spark, dump_path(data_dir), f"{tmp_path}/out").collect()
    )
    labels = fetch_sql_rows(
        data_dir, "SELECT line_id, topic FROM doc_topics WHERE topic IS NOT NULL"
    )
    assert cluster_purity(members, dict(labels)) >= 0.6


def test_topic_model_recovers_planted_topics_and_mixes(spark, tmp_path):
    # Three made-up topics with separate vocabularies, and a last document that mixes two.
    rng = random.Random(5)
    planted = [[made_up_word(40 * topic + n) for n in range(40)] for topic in range(3)]
    texts = [rng.sample(planted[n % 3], 15) for n in range(90)] + [
        planted[0] + planted[1]
    ]
    source = write_text_files(
        tmp_path / "in", dump=["id\t" + " ".join(text) for text in texts]
    )
    *pure, mixed = sorted(
        jobs.discover_topics(spark, source, f"{tmp_path}/out", k=3).collect()
    )
    for n, row in enumerate(pure):
        assert sum(row.topic_mix) == pytest.approx(1)
        assert row.topic_mix[row.topic] > 0.9
        assert len(row.leading_terms) == 10 and set(row.leading_terms) <= set(
            planted[n % 3]
        )
    assert sorted(mixed.topic_mix) == pytest.approx([0, 0.5, 0.5], abs=0.05)


def test_topic_classifier_on_held_out_labels(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.1"
    labels = f"{data_dir}/doc_topics.parquet"
    output = f"{tmp_path}/out"
    given = dict(
        jobs.classify_topics(spark, dump_path(data_dir), labels, output).collect()
    )
    sql = "SELECT line_id, topic FROM doc_topics WHERE held_out AND topic IS NOT NULL"
    right = [
        given[line] == topic
        for line, topic in fetch_sql_rows(data_dir, sql)
        if line in given
    ]
    assert np.mean(right) >= 0.8
    assert_rows(
        spark.read.parquet(f"{output}/quality"), [(len(right), np.mean(right).item())]
    )


def test_topic_classifier_ignores_held_out_labels_and_labels_every_document(
    spark, tmp_path
):
    at_sea = "ship sail mast deck hull keel bow stern wave tide port reef"
    texts = [
        "cat dog " * 50,
        "cat bird " * 50,
        at_sea,
        at_sea,
        at_sea,
        "the",
        "unheard",
        "cat",
    ]
    source = write_text_files(tmp_path / "in", dump=[f"id\t{text}" for text in texts])
    training = [
        (1, "pets", False),
        (2, "pets", False),
        (3, "sea", False),
        (8, None, False),
    ]

    def classify(name, labels):
        labels_path = append_rows(tmp_path / name, "doc_topics", labels)
        return jobs.classify_topics(
            spark, source, labels_path, f"{tmp_path}/{name}/out"
        )

    expected = [(4, "sea"), (5, "sea"), (6, "pets"), (7, "pets"), (8, "pets")]
    assert_rows(
        classify("misled", [*training, (4, "pets", True), (6, "other", True)]), expected
    )
    assert {
        topic
        for _, topic in collect_sorted_rows(classify("unlabelled", [(1, "pets", True)]))
    } == {None}


def test_fits_end_at_the_first_pass_that_is_within_their_tolerance(spark, caplog):
    rng = random.Random(0)
    lines = [
        "id\t" + " ".join(map(made_up_word, rng.sample(range(90), 12)))
        for _ in range(80)
    ]
    corpus = index.Corpus.of(
        parse_documents(create_df(spark, "doc_lines", number_lines(lines)))
    )
    matrix = TermMatrix.of(vectors.build_unit_vectors(corpus))

    def logged(model, tolerance):
        with caplog.at_level(logging.DEBUG, model.__name__):
            model.fit(matrix, 2, tolerance)
        return np.array(
            [line.args for line in caplog.records if line.name == model.__name__]
        ).T

    _, strengths = logged(latent, 0.01)
    *earlier, last = strengths[1:] / strengths[:-1] - 1
    assert last <= 0.01 < min(earlier)
    *earlier, last = np.divide(*logged(topics, 0.01))
    assert last <= 0.01 < min(earlier)
