"""Test detection of verbatim and reparameterised leaks of synthetic benchmark questions."""

import random

import pytest

from tests.compare import assert_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    random_words,
    table,
    create_docs_with_edge_cases,
)
from wordwing.llm import decontamination
from wordwing.llm.decontamination import MatchRule, find_leaks, flag_contaminated

format_question = (
    "{} walks {} {} to meet {}, and {} cycles {} {} back with {}."
    " How far is {} from the home of {}?"
).format
ITEM = format_question("Ann", 3, "km", "Bob", "Ann", 3, "km", "Bob", "Ann", "Bob")
ITEMS = [
    (1, ITEM),
    (9, ITEM),
    (2, "Name the largest moon of Saturn."),
    (None, "Continue: 2, 4, 8, 16, 32, 64, 128, 256, 512"),
    (4, "Yes or no?"),
    (5, None),
    (6, ""),
]


def find_text_leaks(spark, texts, rule=MatchRule(), items=ITEMS):
    leaks_df = find_leaks(
        create_docs_with_edge_cases(spark, texts)[0],
        table(spark, "benchmark", items),
        rule,
    )
    return leaks_df.filter("not short").select(
        "doc_id", "item_id", "coverage", "reparameterised"
    )


@pytest.mark.usefixtures("in_small_pieces")
def test_detects_copies_and_consistent_substitutions(spark):
    reparameterised = format_question(
        "Zoë", "1,200.5", "miles", "Li", "Zoë", "one", "mile", "Li", "Zoë", "Li"
    )
    texts = [
        f"before {ITEM} after",
        ITEM.upper().replace(" ", "!!\n "),
        ITEM.lower(),
        f"{reparameterised} {ITEM}",
        "Quiz: name the largest moon of SATURN",
        "continue 2 4 8 16 32 64 128 256 512",
        " ".join(ITEM.split()[:13]),
    ]
    expected = [
        (0, 1, 1.0, False),
        (1, 1, 1.0, False),
        (2, 1, 1.0, False),
        (3, 1, 1.0, True),
    ]
    expected += [(4, 2, 1.0, False), (5, None, 1.0, False), (6, 1, 13 / 24, False)]
    assert_rows(find_text_leaks(spark, texts), expected)


def test_ignores_inconsistent_slots_fragments_and_different_number_sequences(spark):
    texts = [
        format_question("Zoë", 5, "km", "Li", "Max", 5, "km", "Li", "Zoë", "Li"),
        format_question("Li", 5, "km", "Li", "Li", 5, "km", "Li", "Li", "Li"),
        format_question("Zoë", 5, "km", "Li", "Zoë", 5, "hours", "Li", "Zoë", "Li"),
        format_question(*range(10)),
        " ".join(ITEM.split()[:12]),
        "Continue: 1, 2, 3, 4, 5, 6, 7, 8, 9",
        "Yes or no?",
        "Name the largest moon of Neptune.",
    ]
    assert find_text_leaks(spark, texts).collect() == []


def test_bind_numbers_requires_consistent_number_substitution(spark):
    texts = [
        format_question("Zoë", 5, "km", "Li", "Zoë", n, "km", "Li", "Zoë", "Li")
        for n in (5, 6)
    ]
    assert_rows(
        find_text_leaks(spark, texts, MatchRule(bind_numbers=True)), [(0, 1, 1.0, True)]
    )


def test_flag_contaminated_returns_one_row_per_document(spark, no_documents):
    texts = [ITEM, f"{ITEMS[2][1]} {ITEM}", "Say yes or no."]
    docs = create_docs_with_edge_cases(spark, texts)[0]
    items = table(spark, "benchmark", ITEMS)
    clean_rows = [
        (doc_id, False, 0, None, 0.0, False, int(doc_id == 2))
        for doc_id in (2, *EDGE_CASE_TEXTS)
    ]
    contaminated_rows = [(0, True, 1, 1, 1.0, False, 0), (1, True, 2, 2, 1.0, False, 0)]
    assert_rows(flag_contaminated(docs, items), contaminated_rows + clean_rows)
    assert (
        flag_contaminated(docs, items.limit(0)).filter("contaminated").collect() == []
    )
    assert flag_contaminated(no_documents, items).collect() == []


def test_short_items_require_full_match_and_are_flagged_as_short(spark):
    items = table(
        spark, "benchmark", [(1, "Define quantum entanglement briefly."), (2, "Add 2")]
    )
    docs, _ = create_docs_with_edge_cases(
        spark, ["So: define QUANTUM entanglement, briefly", "Add 4"]
    )
    assert_rows(find_leaks(docs, items), [(0, 1, 1.0, False, 1, True)])


def test_unrelated_item_does_not_affect_matches(spark):
    format_item = "{0} has 12 apples and gives 5 of them to {1}. How many apples does {0} have?".format
    items = [
        (1, format_item("Tom", "Sara")),
        (2, "Please mark the total on the restaurant bill."),
    ]
    for benchmark_items in (items[:1], items):
        assert_rows(
            find_text_leaks(
                spark, [format_item("Mark", "Bill")], items=benchmark_items
            ),
            [(0, 1, 1.0, True)],
        )


def test_join_scales_linearly_with_item_variants_and_reports_exact_match(
    spark, monkeypatch
):
    original_alignments = decontamination._alignments
    join_row_counts = []

    def alignments_spy(matches, rule):
        join_row_counts.append(matches.count())
        return original_alignments(matches, rule)

    monkeypatch.setattr(decontamination, "_alignments", alignments_spy)
    for n_variants in (100, 200):
        texts = [ITEM.replace("3", str(n)) for n in range(n_variants)]
        docs, items = (
            table(spark, name, enumerate(texts)) for name in ("documents", "benchmark")
        )
        assert_rows(
            find_leaks(docs, items),
            [(n, n, 1.0, False, n_variants, False) for n in range(n_variants)],
        )
    assert join_row_counts[1] == 2 * join_row_counts[0]


def test_random_rewrites_match_reference_implementation(spark):
    rng = random.Random(6)
    slot_values = [
        ["Ann", "Bob", "Cy", "Di"],
        ["km", "kg", "hours"],
        ["3", "14", "ten"],
    ]
    slot_types = {
        word: slot_type for slot_type, words in enumerate(slot_values) for word in words
    }

    def random_token(position):
        return (
            rng.choice(rng.choice(slot_values))
            if position % 3 == 1
            else random_words(rng, 1, 50)[0]
        )

    def rewrite_item(item):
        substitutions = {
            a: b
            for words in slot_values
            for a, b in zip(words, rng.sample(words, len(words)))
        }
        words = [substitutions.get(word, word) for word in item]
        for position in rng.sample(range(len(words)), rng.randrange(2)):
            words[position] = random_token(position)
        for position in rng.sample(range(1, len(words), 3), rng.randrange(2)):
            words[position] = rng.choice(slot_values[slot_types[words[position]]])
        return random_words(rng, rng.randrange(4)) + words

    def matches_item(item, words):
        pairs = set(zip(item, words))
        bindings = [(a, b) for a, b in pairs if slot_types.get(a) in (0, 1)]
        names = [b for a, b in bindings if slot_types[a] == 0]
        tokens_match = all(
            slot_types.get(a, a) == slot_types.get(b, b) for a, b in pairs
        )
        return (
            tokens_match
            and len(dict(bindings)) == len(bindings)
            and len(set(names)) == len(names)
        )

    items = [
        [random_token(position) for position in range(rng.randrange(14, 25))]
        for _ in range(20)
    ]
    docs = [rewrite_item(rng.choice(items)) for _ in range(300)]
    expected = [
        (doc_id, item_id)
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
        if any(
            matches_item(item, doc[start:]) for start in range(len(doc) - len(item) + 1)
        )
    ]
    full_match_rule = MatchRule(min_coverage=1, min_aligned=99)
    leaks_df = find_text_leaks(
        spark,
        list(map(" ".join, docs)),
        full_match_rule,
        enumerate(map(" ".join, items)),
    )
    assert 50 < len(expected) < 250
    assert_rows(leaks_df.select("doc_id", "item_id"), expected)
