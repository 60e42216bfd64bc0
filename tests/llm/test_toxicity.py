"""Test the conditional random field against brute-force enumeration, and toxicity scores on held-out texts."""

import random
from itertools import groupby, product

import numpy as np
import pytest

from tests.compare import assert_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    random_words,
    create_padded_df,
    table,
    create_docs_with_edge_cases,
)
from wordwing.llm import crf, toxicity
from wordwing.llm.tokens import Tokens

# Made-up words used as placeholders for insults.
INSULTS = ["grobnik", "snerdy", "vilpot"]


@pytest.mark.parametrize("coupling", [-3.0, 0.0, 8.0])
def test_forward_backward_matches_brute_force(coupling):
    scores = np.random.default_rng(0).normal(-2, 3, 10)
    edge_mask = np.arange(9) != 3
    tag_sequences = np.array(list(product([0, 1], repeat=10)))
    pair_counts = (tag_sequences[:, 1:] & tag_sequences[:, :-1]) @ edge_mask
    weights = np.exp(tag_sequences @ scores + coupling * pair_counts)
    marginals, expected_pair_count, log_partition = crf.forward_backward(
        scores, coupling, edge_mask
    )
    assert marginals == pytest.approx(weights @ tag_sequences / weights.sum())
    assert expected_pair_count == pytest.approx(weights @ pair_counts / weights.sum())
    assert log_partition == pytest.approx(np.log(weights.sum()))


def test_scores_and_spans_match_brute_force(spark):
    word_weights = {"grobnik": 4.0, "vilpot": 2.2, "old": 0.9, "tree": -1.0}
    bias = -2.5
    coupling = 1.5
    base_tagger = crf.fit_tagger(
        Tokens.of([list(word_weights)]), np.zeros(len(word_weights), bool)
    )
    weights = [
        np.array([word_weights[word] for word in base_tagger.forms[0].to_pylist()])
    ]
    weights += map(np.zeros_like, base_tagger.weights[1:])
    tagger = crf.Tagger(base_tagger.forms, base_tagger.pairs, weights, bias, coupling)
    rng, expected = random.Random(6), []
    texts = [rng.choices([*word_weights, "unknown"], k=n % 9 + 1) for n in range(40)]
    for doc_id, words in enumerate(texts):
        tag_sequences = np.array(list(product([0, 1], repeat=len(words))))
        pair_counts = (tag_sequences[:, 1:] & tag_sequences[:, :-1]).sum(axis=1)
        odds = np.exp(
            tag_sequences @ [bias + word_weights.get(w, 0) for w in words]
            + coupling * pair_counts
        )
        marginals = odds @ tag_sequences / odds.sum()
        starts, spans = np.cumsum([0, *(len(word) + 2 for word in words)]).tolist(), []
        for is_toxic, run in groupby(range(len(words)), lambda n: marginals[n] > 0.5):
            if is_toxic and (run := list(run)):
                spans.append(
                    (
                        starts[run[0]],
                        starts[run[-1] + 1] - 2,
                        float(marginals[run].max()),
                    )
                )
        sum_squares = (marginals**2).sum()
        logit = (
            np.log1p(sum_squares)
            + np.log1p(100 * sum_squares / (len(words) + 12)) / 2
            + marginals.max()
        )
        expected.append(
            (doc_id, float(1 / (1 + np.exp(2 - logit))), float(marginals.sum()), spans)
        )
    docs = table(spark, "documents", list(enumerate(map(", ".join, texts))))
    model = toxicity.ToxicityModel(tagger, np.array([-2, 1, 0.5, 1]))
    assert {len(spans) for *_, spans in expected} >= {0, 1, 2}
    assert_rows(toxicity.score_toxicity(docs, model), expected)


def test_tagger_disambiguates_words_by_context():
    phrases = {
        "you old goat": [0, 1, 1],
        "an old house": [0, 0, 0],
        "a mountain goat": [0, 0, 0],
    }
    words = Tokens.of([phrase.split() for phrase in phrases] * 20)
    tags = np.array(list(phrases.values()) * 20, bool).ravel()
    tagger = crf.fit_tagger(words, tags)
    assert tagger.coupling > 0
    assert ((tagger.marginals(words) > 0.5) == tags).all()


@pytest.fixture(scope="module")
def model(spark):
    """A model trained on document labels, including many duplicates of one toxic text containing "zebra"."""
    rng, texts = random.Random(0), []
    for doc_id in range(400):
        words = random_words(rng, rng.randrange(20, 200), 300) + rng.sample(
            INSULTS, 2 * (doc_id % 8 == 0)
        )
        texts.append(" ".join(rng.sample(words, len(words))))
    texts += [f"{texts[0]} zebra"] * 30
    labels = [
        (n, 0, int(any(word in text for word in INSULTS)))
        for n, text in enumerate(texts)
    ]
    labels += [(1, 0, None), (None, 0, 1), (9999, 0, 1), labels[8]]
    docs, _ = create_docs_with_edge_cases(spark, texts)
    return toxicity.fit_toxicity_model(docs, table(spark, "labels", labels))


def test_scores_unseen_texts_and_returns_span_offsets(spark, model):
    rng = random.Random(1)
    clean_text, long_clean_text = (
        " ".join(random_words(rng, n, 300)) for n in (60, 30_000)
    )
    toxic_text = f"😀 {clean_text},GROBNIK!! {clean_text}\n(snerdy)"
    docs, _ = create_docs_with_edge_cases(
        spark, [toxic_text, clean_text, long_clean_text, "zebra zebra"]
    )
    rows = {row.doc_id: row for row in toxicity.score_toxicity(docs, model).collect()}
    assert set(rows) == {0, 1, 2, 3, *EDGE_CASE_TEXTS}
    assert [toxic_text[span.start : span.end] for span in rows[0].spans] == [
        "GROBNIK",
        "snerdy",
    ]
    assert 0.5 < rows.pop(0).score <= 1
    assert all(0 <= row.score < 0.5 and not row.spans for row in rows.values())


def test_token_annotations_produce_multi_word_spans(spark):
    valid_rows = [
        (["an", "old", "goat"], [False, True, True]),
        (["an", "old", "oak"], [False] * 3),
    ]
    malformed_rows = [(None, None), (["goat"], []), (["goat", None], [True, True])]
    schema = "tokens array<string>, tags array<boolean>"
    annotated_df = create_padded_df(spark, schema, valid_rows * 30 + malformed_rows)
    docs = table(spark, "documents", [(1, "An old  goat."), (2, "An old oak.")])
    model = toxicity.fit_toxicity_model(
        docs, table(spark, "labels", [(1, 0, 1)]), annotated_df
    )
    spans = (
        toxicity.score_toxicity(docs, model)
        .selectExpr("doc_id", "inline(spans)")
        .collect()
    )
    assert [span[:3] for span in spans] == [(1, 3, 12)]


def test_handles_empty_labels_and_documents(spark, no_documents):
    untrained_model = toxicity.fit_toxicity_model(
        no_documents, table(spark, "labels", [])
    )
    scores = toxicity.score_toxicity(
        create_docs_with_edge_cases(spark, INSULTS)[0], untrained_model
    ).collect()
    assert all(row.score < 0.5 and not row.spans for row in scores)
    assert toxicity.score_toxicity(no_documents, untrained_model).collect() == []


@pytest.mark.parametrize(
    "harmless", [["go", "boil", "rocks"], ["go boil", "boil rocks"]]
)
def test_learns_toxic_phrase_composed_of_harmless_parts(spark, harmless):
    rng, phrase = random.Random(2), "Go boil rocks"

    def make_text(doc_id):
        parts = random_words(rng, 30, 300) + harmless * 2 + [phrase] * (doc_id % 5 == 0)
        return " ".join(
            f"{part} {random_words(rng, 1, 300)[0]}"
            for part in rng.sample(parts, len(parts))
        )

    texts = list(map(make_text, range(1000)))
    docs = table(spark, "documents", enumerate(texts))
    labels = table(spark, "labels", [(n, 0, int(n % 5 == 0)) for n in range(800)])
    model = toxicity.fit_toxicity_model(docs, labels)
    for row in toxicity.score_toxicity(docs.filter("doc_id >= 800"), model).collect():
        span_texts = [texts[row.doc_id][span.start : span.end] for span in row.spans]
        assert span_texts == [phrase] * (row.doc_id % 5 == 0) and (
            row.score >= 0.5
        ) == bool(span_texts)
