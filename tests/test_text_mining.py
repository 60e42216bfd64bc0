"""Test segmentation and term sets against brute force, and snippets against known results."""

import math
import random
from collections import Counter
from functools import reduce
from itertools import combinations, product

import pytest

from tests.compare import assert_rows
from tests.samples import append_rows, write_text_files
from tests.scans import get_physical_plan
from tests.settings import LARGE_SCALE_CONF, session_settings
from wordwing.jobs import text_mining
from wordwing.operators import snippets, term_sets
from wordwing.operators.segmentation import Lexicon, segment_texts
from wordwing.plans import limits


def create_texts_df(spark, texts):
    return spark.createDataFrame(
        list(enumerate(texts)), "line_id bigint, text string"
    ).coalesce(2)


def enumerate_segmentations(text, words):
    if not text:
        yield []
    for end in range(1, len(text) + 1):
        if end == 1 or text[:end] in words:
            yield from (
                [text[:end], *rest]
                for rest in enumerate_segmentations(text[end:], words)
            )


@pytest.mark.parametrize("n_common", [0, 15, 10_000])
def test_segmentation_is_optimal_regardless_of_broadcast_limit(spark, n_common):
    rng = random.Random(4)
    words = [
        "".join(rng.choices("ab𝔞", k=rng.choice([2, 2, 3, 4, 8, 9, 10])))
        for _ in range(90)
    ]
    counts = Counter([*words, "a", "xy", "yz"])
    texts = [
        "".join(rng.sample(words, 2))[:13] + rng.choice(["", "q", "a"])
        for _ in range(60)
    ]
    texts += ["xyz", "", "\n😀"]

    def cost(tokens):
        total = counts.total() + 1
        return sum(
            math.floor(1000 * math.log(total / counts.get(token, 1)))
            for token in tokens
        )

    expected = [
        min(
            enumerate_segmentations(text, counts),
            key=lambda tokens: (cost(tokens), [-len(t) for t in tokens]),
        )
        for text in texts
    ]
    assert expected[60] == ["xy", "z"] and any(
        len(token) > 8 for tokens in expected for token in tokens
    )
    with session_settings(
        spark, LARGE_SCALE_CONF | {limits.BROADCAST_BYTES_KEY: str(256 * n_common)}
    ):
        lexicon = Lexicon.of(
            create_texts_df(spark, ["1_".join(counts.elements()).upper(), None])
        )
        result_df = segment_texts(create_texts_df(spark, [*texts, None]), lexicon)
        assert_rows(
            result_df,
            [(n, tokens, cost(tokens)) for n, tokens in enumerate([*expected, []])],
        )


def test_segmentation_handles_long_text_long_words_and_empty_lexicon(spark):
    tokens = ["ab" * 600, "cat", "dog"] * 50
    result_df = segment_texts(
        create_texts_df(spark, ["".join(tokens)]),
        Lexicon.of(create_texts_df(spark, tokens[:3])),
    )
    assert result_df.first().pieces == tokens
    unknown_df = segment_texts(
        create_texts_df(spark, ["ab"]), Lexicon.of(create_texts_df(spark, []))
    )
    assert_rows(unknown_df, [(0, ["a", "b"], 0)])


def test_spaces_are_inserted_only_within_unspaced_scripts(spark, tmp_path):
    spaced_corpus = write_text_files(
        tmp_path / "spaced", a=["1\t東京 大学 東京 京都 コーヒー", "2\t大学生"]
    )
    dump = write_text_files(
        tmp_path / "dump", a=["7\tIn 東京大学生, Asia:コーヒー京都", "8\tPlain", "odd"]
    )
    result_df = text_mining.space_out_dump(
        spark, dump, spaced_corpus, f"{tmp_path}/out"
    )
    assert_rows(
        result_df, [("7", "In 東京 大学生, Asia:コーヒー 京都"), ("8", "Plain")]
    )


@pytest.mark.parametrize(
    "min_docs, min_share, least", [(1, 0, 1), (5, 0.07, 14), (60, 0.1, 60)]
)
def test_closed_term_sets_match_brute_force(
    spark, monkeypatch, min_docs, min_share, least
):
    monkeypatch.setattr(term_sets, "WORDS_AT_ONCE", 50)
    rng = random.Random(least)
    terms = ["ant", "bee", "cat", "dog", "élk", "fox"]
    baskets = [{term for term in terms if rng.random() < 0.6} for _ in range(190)] + [
        set()
    ] * 10
    baskets = [
        basket | {"gnu"} if basket >= {"ant", "cat"} else basket for basket in baskets
    ]
    expected = []
    for itemset in (
        set(c) for size in range(1, 8) for c in combinations([*terms, "gnu"], size)
    ):
        supporting_baskets = [basket for basket in baskets if itemset <= basket]
        if (
            len(supporting_baskets) >= least
            and reduce(set.intersection, supporting_baskets) == itemset
        ):
            expected.append(
                (" ".join(sorted(itemset)), len(itemset), len(supporting_baskets))
            )
    documents_df = create_texts_df(
        spark, [" ".join([*basket, *basket]) for basket in baskets]
    )
    with session_settings(spark, LARGE_SCALE_CONF | {limits.ROWS_PER_TASK_KEY: "10"}):
        assert_rows(
            term_sets.mine_closed_term_sets(documents_df, min_docs, min_share), expected
        )


def test_duplicate_long_documents_yield_one_term_set(spark, tmp_path):
    text = " ".join(map("".join, product("bcdfgh", repeat=4)))
    dump = write_text_files(tmp_path / "dump", a=[f"1\t{text}"] * 20)
    assert_rows(
        text_mining.find_term_sets(spark, dump, f"{tmp_path}/one"), [(text, 6**4, 20)]
    )
    assert text_mining.find_term_sets(
        spark, dump, f"{tmp_path}/none", min_docs=21
    ).isEmpty()


def test_snippet_offsets_use_code_points_of_original_text(spark, tmp_path):
    lines = [
        "1\t😀 İstanbul, cat - - dog; CAT dog cat",
        "2\tconcat Owl's",
        "3\tnothing",
    ]
    phrases = [(1, "dog cat owl"), (2, "İSTANBUL cat"), (3, None)]
    searches_path = append_rows(tmp_path, "saved_searches", phrases)
    dump = write_text_files(tmp_path / "dump", a=lines)
    assert_rows(
        text_mining.write_snippets(spark, dump, searches_path, f"{tmp_path}/out"),
        [(1, 1, 2, 26, "CAT dog"), (1, 2, 1, 8, "Owl"), (2, 1, 2, 3, "İstanbul, cat")],
    )
    plan = get_physical_plan(
        snippets.extract_snippets(
            create_texts_df(spark, lines), spark.read.parquet(searches_path)
        )
    )
    assert plan.index("Generate posexplode") < plan.index("Exchange hashpartitioning")
