"""Check boolean search against Python sets, and wildcard search against brute-force matching."""

import fnmatch
import random
import re
from functools import partial
from itertools import product

import pytest

from tests.compare import assert_rows
from tests.samples import append_rows
from tests.scans import get_physical_plan, collect_scan_metrics
from wordwing import cli
from wordwing.jobs import bitmap_index
from wordwing.operators import bitmaps, boolean_search, wildcards
from wordwing.sources.documents import read_documents
from wordwing.sources.tables import create_single_column_df

COMMON_TERMS = ["cat", "dog", "owl", "élan", "𝔞𝔟𝔠"]
RARE_TERMS = [
    "".join(letters) for n in (3, 4, 6) for letters in product("abé", repeat=n)
] + ["a" * 1500]


@pytest.fixture(scope="module")
def documents():
    """Map line IDs to terms, covering negative IDs, word and chunk boundaries and int64 limits."""
    rng = random.Random(1)
    ids = [*range(-150, 130), *range(4090, 4100), 10**12, -(2**63), 2**63 - 1]
    term_sets = [
        {*rng.sample(COMMON_TERMS, n % 4), *rng.sample(RARE_TERMS, n % 5 * 2)}
        for n in range(len(ids))
    ]
    return dict(zip(ids, term_sets)) | {5000: {RARE_TERMS[-1]}}


@pytest.fixture(scope="module")
def dump(tmp_path_factory, documents):
    lines = [(n, "dump", f"id\t- {' '.join(terms)}") for n, terms in documents.items()]
    return append_rows(
        tmp_path_factory.mktemp("dump"), "doc_lines", [*lines, (131, "dump", "cat")]
    )


@pytest.fixture(scope="module")
def index_path(spark, tmp_path_factory, dump):
    path = str(tmp_path_factory.mktemp("index"))
    bitmap_index.build_bitmap_index(spark, dump, path)
    return path


def random_expression(rng, documents, depth):
    """Return a random boolean expression and the IDs of the documents that match it."""
    if not depth:
        term = rng.choice([*COMMON_TERMS, "unheard"])
        return rng.choice([term, term.title()]), {
            n for n in documents if term in documents[n]
        }
    (left, left_ids), (right, right_ids) = (
        random_expression(rng, documents, child_depth)
        for child_depth in (depth - 1, rng.randrange(depth))
    )
    and_case = (f"({left} AND {right})", left_ids & right_ids)
    or_case = (f"({left} OR {right})", left_ids | right_ids)
    return rng.choice([and_case, or_case, (f"NOT {left}", documents.keys() - left_ids)])


def test_expressions_match_python_set_operations(
    spark, as_if_huge, index_path, documents
):
    rng = random.Random(2)
    expected = dict(random_expression(rng, documents, n % 6) for n in range(40))
    cat_ids = {n for n in documents if "cat" in documents[n]}
    expected["NOT (unheard OR " * 1100 + "cat" + ")" * 1100] = cat_ids
    counts = [
        (e, len(s), min(s, default=None), max(s, default=None))
        for e, s in expected.items()
    ]
    expressions = (*expected, counts[0][0])
    assert_rows(
        bitmap_index.match_expressions(spark, index_path, expressions),
        counts + counts[:1],
    )
    matches_df = bitmap_index.match_expressions(
        spark, index_path, expressions, listing=True
    )
    assert_rows(
        matches_df,
        [(expression, n) for expression in expressions for n in expected[expression]],
    )


def test_operator_precedence_is_not_then_and_then_or():
    assert (
        boolean_search.to_postfix("a OR NOT b AND c OR d")
        == "a b NOT c AND OR d OR".split()
    )


@pytest.mark.parametrize(
    "expression",
    ["", "cat dog", "cat AND", "OR cat", "(cat", "cat)", "()", "cat NOT dog", "NOT"],
)
def test_rejects_malformed_expressions(expression):
    with pytest.raises(ValueError, match="missing|never opened"):
        boolean_search.to_postfix(expression)


def test_cli_reports_malformed_expression(index_path, capsys):
    with pytest.raises(SystemExit):
        cli.main(["match-expressions", index_path, "cat", "cat AND (dog"])
    assert "'cat AND (dog': a bracket is missing at the end" in capsys.readouterr().err


def test_bitmap_build_does_not_shuffle_postings(spark, dump):
    plan = get_physical_plan(bitmaps.build_term_bitmaps(read_documents(spark, dump)))
    assert plan.index("Generate explode") < plan.index("Exchange")


def test_wildcards_match_brute_force(spark, as_if_huge, index_path, documents):
    rng = random.Random(3)
    terms = set().union(*documents.values())
    patterns = {"".join(rng.choices("aabbé*?", k=rng.randrange(8))) for _ in range(150)}
    patterns |= {
        "*",
        "???",
        "?𝔟?",
        "c.t",
        "c[a]t",
        "^cat$",
        "\\",
        "c_t",
        "ca%",
        "CAT",
        "*aaaaaaa*",
    }
    terms_by_pattern = {}
    for pattern in patterns:
        regex = re.compile(fnmatch.translate(pattern.replace("[", "[[]")))
        terms_by_pattern[pattern] = {term for term in terms if regex.match(term)}
    doc_freq = {
        term: sum(term in doc_terms for doc_terms in documents.values())
        for term in terms
    }
    matches_df = bitmap_index.match_wildcards(
        spark, index_path, (*patterns, None, "*"), listing=True
    )
    assert_rows(
        matches_df,
        [
            (pattern, t, doc_freq[t])
            for pattern in patterns
            for t in terms_by_pattern[pattern]
        ],
    )
    expected_summary = [
        (
            pattern,
            len(matches),
            sum(bool(matches & doc_terms) for doc_terms in documents.values()),
            min(
                matches, key=lambda term: (-doc_freq[term], term.encode()), default=None
            ),
        )
        for pattern, matches in terms_by_pattern.items()
    ]
    assert_rows(
        bitmap_index.match_wildcards(spark, index_path, tuple(patterns)),
        expected_summary,
    )


def test_leading_wildcard_reads_one_bucket_and_avoids_backtracking(spark, index_path):
    gram_table = bitmap_index.BitmapIndex.open(spark, index_path).by_gram
    candidates_df = wildcards.find_candidate_terms(
        create_single_column_df(spark, "pattern", ["*lan*"]),
        partial(gram_table.read, None),
    )
    assert (
        collect_scan_metrics(candidates_df)["files"] == 1 and candidates_df.count() == 1
    )
    assert "Cartesian" not in get_physical_plan(
        candidates_df
    ) and "NestedLoop" not in get_physical_plan(candidates_df)
    assert bitmap_index.match_wildcards(
        spark, index_path, ("*aa" * 751,), listing=True
    ).isEmpty()
