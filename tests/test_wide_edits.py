"""Tests for merging edits that affect most blocks of a stored index."""

import random

from tests.samples import append_rows
from tests.settings import session_settings
from tests.test_index_upkeep import assert_postings, create_index
from tests.test_ranked_search import NOON, TERMS
from tests.traffic import traffic
from wordwing.jobs import editable_index


def test_edits_affecting_most_blocks_do_not_shuffle_stored_postings(spark, tmp_path):
    rng = random.Random(6)
    texts = {str(n): " ".join(rng.choices(TERMS, k=80)) for n in range(3000)}
    path = create_index(spark, tmp_path, texts)
    deleted_keys = list(texts)[::25]
    edits = [(n, key, NOON, None) for n, key in enumerate(deleted_keys)] + [
        (-1, "new", NOON, "bcd cat")
    ]
    edits = spark.read.parquet(append_rows(tmp_path, "doc_edits", edits))
    no_auto_broadcast = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with session_settings(spark, no_auto_broadcast), traffic(spark) as merge_metrics:
        editable_index.merge_edits(edits, path)
    with traffic(spark) as full_shuffle_metrics:
        blocks_df = editable_index.Snapshot(spark, path).blocks().repartition(8, "term")
        blocks_df.write.format("noop").mode("overwrite").save()
    assert merge_metrics["bytes"] < full_shuffle_metrics["bytes"] / 4
    remaining_texts = {
        key: text for key, text in texts.items() if key not in deleted_keys
    }
    assert_postings(spark, path, remaining_texts | {"new": "bcd cat"})
