"""Score document quality with gradient-boosted trees over text statistics.

Features come only from the full text, which is held in memory by a single task, however long. A
null text is treated as empty and scored like any other. Documents are deduplicated with
``deduplicate_by_id``, other columns are ignored, and empty input returns no rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordwing.functions.numeric import all_not_null
from wordwing.llm import tokens
from wordwing.llm.boosting import BoostingParams, Forest, fit_forest
from wordwing.llm.corpus import document_texts
from wordwing.llm.fitting import bounded_sample_large
from wordwing.llm.text_statistics import STATISTICS, compute_statistics
from wordwing.plans.scratch import materialize
from wordwing.plans.skew import join_on_unique_keys


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id`` and one column per feature in ``STATISTICS``."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in tokens.iter_text_blocks(batches):
            columns = [block["doc_id"], *compute_statistics(block["text"]).T]
            yield pa.record_batch(columns, ["doc_id", *STATISTICS])

    schema = ", ".join(["doc_id bigint", *(f"{name} float" for name in STATISTICS)])
    return document_texts(docs).mapInArrow(extract_features, schema)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 50_000,
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit ``labels.quality`` on a hash-based sample of up to ``max_documents`` labelled documents.

    A quality above 0 is the positive class. Labels that contain a null or have no matching document
    are ignored, and multiple labels for one document are averaged. With no usable labels, the model
    predicts 0.5 for every text.
    """
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    binary_label = (F.col("quality") > 0).cast("double")
    labels_by_doc = labels.filter(all_not_null("doc_id", "quality")).groupBy(doc_id)
    mean_labels = materialize(labels_by_doc.agg(F.avg(binary_label).alias("good")))
    sampled_labels = materialize(
        bounded_sample_large(mean_labels, max_documents, "doc_id")
    )
    texts = join_on_unique_keys(
        docs.select("doc_id", "text"), sampled_labels, ["doc_id"], "semi"
    )
    training_data = (
        compute_document_statistics(texts)
        .toArrow()
        .join(sampled_labels.toArrow(), "doc_id")
        .sort_by("doc_id")
    )
    features = np.column_stack([training_data[name].to_numpy() for name in STATISTICS])
    return fit_forest(features, training_data["good"].to_numpy(), params)


def score_quality(docs: DataFrame, model: Forest) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of good quality, without shuffling texts."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in tokens.iter_text_blocks(batches):
            scores = model.predict(compute_statistics(block["text"]))
            yield pa.record_batch([block["doc_id"], scores], ["doc_id", "score"])

    return document_texts(docs).mapInArrow(score_batches, "doc_id bigint, score double")
