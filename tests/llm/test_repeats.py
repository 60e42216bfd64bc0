"""Tests for repeated-passage removal, using a brute-force count of every window as the reference."""

import random
from collections import defaultdict

import pytest

from tests.compare import assert_rows
from tests.llm.samples import (
    random_words,
    table,
    create_docs_with_edge_cases,
    split_words,
)
from wordwing.llm import repeats, tokens


def remove_repeated_windows(texts, window, keep_first):
    words = {doc_id: split_words(text) for doc_id, text in texts.items()}
    occurrences = defaultdict(list)
    for doc_id, doc_words in sorted(words.items()):
        for start in range(len(doc_words) - window + 1):
            occurrences[tuple(doc_words[start : start + window])].append(
                (doc_id, start)
            )
    repeated = [
        position
        for matches in occurrences.values()
        if matches[1:]
        for position in matches[keep_first:]
    ]
    removed = {(doc_id, start + n) for doc_id, start in repeated for n in range(window)}
    return {
        d: [word for n, word in enumerate(words[d]) if (d, n) not in removed]
        for d in words
    }


def check(spark, texts, window, keep_first=False):
    docs, texts = create_docs_with_edge_cases(spark, texts)
    expected = remove_repeated_windows(texts, window, keep_first)
    rows = repeats.remove_repeats(docs, window, keep_first).collect()
    assert {row.doc_id: split_words(row.text) for row in rows} == expected
    for row in rows:
        assert row.n_words == row.n_removed + len(expected[row.doc_id])
        assert row.n_removed or row.text == texts[row.doc_id]


@pytest.mark.usefixtures("in_small_pieces")
@pytest.mark.parametrize("window, keep_first", [(2, False), (7, False), (7, True)])
def test_branching_cyclic_and_duplicate_texts_match_brute_force(
    spark, window, keep_first
):
    rng = random.Random(window)
    passage = random_words(rng, 30)
    texts = [random_words(rng, rng.randrange(60), vocabulary=3) for _ in range(40)]
    texts += [
        random_words(rng, 9) + passage[rng.randrange(9) : rng.randrange(15, 31)]
        for _ in range(20)
    ]
    texts += [
        passage,
        passage,
        ["ha"] * 40,
        ["to", "fro"] * 20,
        random_words(rng, 12) * 2,
    ]
    check(spark, [" ".join(words) for words in texts], window, keep_first)


def test_hash_collisions_are_not_treated_as_repeats(spark, monkeypatch):
    original_string_hashes = tokens.string_hashes
    monkeypatch.setattr(
        tokens,
        "string_hashes",
        lambda words: original_string_hashes(tokens.pc.ascii_lower(words)),
    )
    check(spark, ["a b c d", "A b C d", "x y z", "x y z"], window=3)


def test_nonbranching_path_forms_one_span_and_surrounding_whitespace_is_preserved(
    spark,
):
    rows = [
        (1, " A\tb c d e\nB \n", "en", "s", 15),
        (2, "b  c d e", None, None, 8),
        (3, None),
    ]
    docs = table(spark, "documents", rows)
    assert_rows(
        repeats.find_repeated_spans(docs, window=2), [(1, 1, 5, 2), (2, 0, 4, 2)]
    )
    cleaned_df = repeats.remove_repeats_from_docs(docs, window=2)
    assert cleaned_df.dtypes == docs.dtypes
    expected = [(1, " A\tB \n", "en", "s", 6), (3, None, None, None, None)]
    assert_rows(cleaned_df.select(docs.columns[:5]), expected)


def test_empty_input_returns_no_rows(no_documents):
    assert repeats.remove_repeats(no_documents).collect() == []
