"""Tests that each term's top documents are computed from candidate postings only."""

from tests.compare import assert_rows
from tests.test_index_upkeep import create_index
from wordwing.jobs import editable_index
from wordwing.operators import term_lists


def test_only_top_k_candidate_postings_are_sorted(spark, tmp_path, monkeypatch):
    posting_counts = []
    original_build = term_lists.build

    def build_spy(postings, *args, **kwargs):
        posting_counts.append(postings.filter("term = 'cat'").count())
        return original_build(postings, *args, **kwargs)

    monkeypatch.setattr(term_lists, "build", build_spy)
    texts = {f"{n:03}": "cat" + " dog" * (n % 10 + 1) for n in range(500)} | {
        "x": "eel"
    }
    path = create_index(spark, tmp_path, texts, postings_only=False)
    assert posting_counts == [50]
    keys = list(texts)
    expected = [("cat", 500, keys[:200:10]), ("dog", 500, keys[:20]), ("eel", 1, ["x"])]
    assert_rows(editable_index.read_index(spark, path).drop("idf"), expected)
