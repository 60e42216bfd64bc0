"""Test search, related documents and spelling suggestions against manual and brute-force results."""

import math
import random
from collections import Counter

import pytest

from tests.compare import assert_rows
from tests.samples import append_rows, create_df, number_lines, write_text_files
from wordwing.functions.text import LETTERS_PATTERN, Analyzer
from wordwing.jobs import index as jobs
from wordwing.operators import index, missing_terms, search, similarity
from wordwing.sources.documents import parse_documents

LN2, LN4 = math.log(2), math.log(4)


def create_documents_df(spark, *texts):
    return parse_documents(
        create_df(spark, "doc_lines", number_lines(f"id\t{text}" for text in texts))
    )


@pytest.fixture(scope="module")
def corpus(spark):
    """Return a corpus with IDF ln 2 for "cat", ln 4 for "dog" and 0 for "pet" (in 3 of 4 docs)."""
    return index.Corpus.of(
        create_documents_df(spark, "cat cat dog pet", "cat pet", "pet", "owl")
    )


def test_search_sums_distinct_term_scores_and_breaks_ties_by_line_id(spark, corpus):
    phrases = {1: "Dog cat dog", 2: "cat", 3: "pet unknown", 4: None}
    searches_df = create_df(
        spark, "searches", [(n, None, phrase) for n, phrase in phrases.items()] * 2
    )
    assert_rows(
        search.search_index(index.build_weighted_index(corpus), searches_df),
        [(1, 1, 1, LN2 + 0.75 * LN4), (1, 2, 2, LN2), (2, 1, 1, LN2), (2, 2, 2, LN2)],
    )


def test_cosine_search_ignores_unknown_terms(spark, corpus):
    saved_searches_df = create_df(
        spark, "saved_searches", [(1, "cat unknown"), (2, "pet")]
    )
    assert_rows(
        search.cosine_search(corpus, saved_searches_df),
        [(1, 1, 2, 1.0), (1, 2, 1, 1 / 3.25**0.5)],
    )


def test_related_documents_ignore_zero_weight_terms(corpus):
    related_df = similarity.find_related_documents(index.build_weighted_index(corpus))
    assert_rows(related_df, [(1, 1, 2, LN2**2), (2, 1, 1, LN2**2)])


def test_searches_are_tokenized_with_stored_index_analyzer(spark, tmp_path):
    dump_path = write_text_files(tmp_path / "in", dump=["a\tthe cat_dog9", "b\towl"])
    jobs.build_index(
        spark,
        dump_path,
        f"{tmp_path}/index",
        analyzer=Analyzer(LETTERS_PATTERN, ("cat",)),
    )
    searches_path = append_rows(
        tmp_path, "searches", [(1, None, "7dog_the"), (2, None, "cat")]
    )
    assert_rows(
        jobs.answer_searches(spark, f"{tmp_path}/index", searches_path),
        [(1, 1, 1, 2 * LN2)],
    )


def edit_distance(source, target):
    row = range(len(target) + 1)
    for i, a in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(target):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


@pytest.mark.usefixtures("as_if_huge")
def test_spelling_suggestions_match_brute_force_for_any_term_length(spark):
    # Generate synthetic words from a small alphabet, then deliberately misspell them.
    rng, alphabet = random.Random(0), "bcéж𠀀"

    def misspell(word):
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(word) + 1)
            word = (
                word[:pos]
                + rng.choice(["", *alphabet])
                + word[pos + rng.randint(0, 1) :]
            )
        return word

    words = [
        "".join(rng.choices(alphabet, k=rng.choice([3, 5, 9, 11, 40])))
        for _ in range(60)
    ]
    texts = [rng.sample(words, 20) for _ in range(8)]
    search_terms = {term for term in map(misspell, words * 2) if len(term) > 2}
    doc_freqs = Counter(word for text in texts for word in set(text))
    expected = []
    for term in search_terms - set(doc_freqs):
        nearest = sorted(
            (edit_distance(term, word), -doc_freqs[word], word) for word in doc_freqs
        )[:3]
        expected += [
            (term, rank, w, dist, -neg_freq)
            for rank, (dist, neg_freq, w) in enumerate(nearest, 1)
            if dist <= 2
        ]

    searches_df = create_df(
        spark, "searches", [(n, None, term) for n, term in enumerate(search_terms)]
    )
    documents_df = create_documents_df(spark, *map(" ".join, texts))
    assert_rows(missing_terms.suggest_spellings(documents_df, searches_df), expected)


def test_unmatched_term_counts_match_brute_force(spark):
    rng = random.Random(2)
    words = ["ant", "bee", "cat", "dog", "élk", "fox", "gnu", "hen"]
    phrases = [rng.choices(words, k=n % 4) for n in range(25)]
    counts = Counter(
        word for phrase in phrases for word in set(phrase) - {"cat", "dog"}
    )
    ranked_words = sorted(counts, key=lambda word: (-counts[word], word.encode()))
    rows = [(n, None, " ".join(phrase).upper()) for n, phrase in enumerate(phrases)]
    searches_df = create_df(spark, "searches", [*rows, rows[3], (99, None, None)])
    result_df = missing_terms.find_unmatched_terms(
        create_documents_df(spark, "Cat", "dog dog"), searches_df
    )
    assert_rows(
        result_df,
        [(word, counts[word], rank) for rank, word in enumerate(ranked_words, 1)],
    )
