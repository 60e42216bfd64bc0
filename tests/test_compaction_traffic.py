"""Tests for the shuffle volume of index compaction."""

from tests.test_index_upkeep import assert_postings, create_index
from tests.traffic import traffic
from wordwing.jobs import index_upkeep


def test_documents_are_shuffled_only_for_id_assignment_and_write(spark, tmp_path):
    texts = {str(n): "cat" for n in range(4001)}
    path = create_index(spark, tmp_path, texts)
    with traffic(spark) as shuffle_metrics:
        assert index_upkeep.compact_index(spark, path).first().version == 2
    assert shuffle_metrics["rows"] < 2.5 * len(texts)
    assert_postings(spark, path, texts)
