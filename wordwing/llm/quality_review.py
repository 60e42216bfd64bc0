"""Diagnostics to review before filtering on quality: threshold metrics and rejection reasons.

Texts, ids and other columns are handled as in ``quality``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordwing.functions.numeric import all_not_null, zero_if_null
from wordwing.llm.attribution import shapley_values
from wordwing.llm.boosting import Forest
from wordwing.llm.quality import compute_document_statistics
from wordwing.llm.text_statistics import STATISTICS
from wordwing.plans.scratch import materialize
from wordwing.plans.skew import join_on_unique_keys


def explain_rejections(
    docs: DataFrame, model: Forest, threshold: float = 0.7
) -> DataFrame:
    """Return documents scoring below ``threshold``, with the statistic that lowers each score most.

    ``reason`` names that statistic, ``value`` is the document's value, and ``usual`` is the
    baseline: the approximate median over passing documents, or 0 if none pass. ``effects`` holds
    every statistic's Shapley value in log odds. Ties are broken by the order of ``STATISTICS``.
    Texts are read once and never shuffled.
    """
    stats_df = compute_document_statistics(docs)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "score", pa.array(model.predict(_to_feature_matrix(batch)))
            )

    scored_df = materialize(
        stats_df.mapInArrow(score_batches, f"{stats_df.schema.toDDL()}, score double")
    )
    meets_threshold = F.col("score") >= threshold
    medians = (zero_if_null(F.percentile_approx(name, 0.5)) for name in STATISTICS)
    baseline = np.array(
        scored_df.filter(meets_threshold).agg(*medians).first(), np.float32
    )

    def explain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = _to_feature_matrix(batch)
            effects = shapley_values(model, features, baseline)
            reason_indices = effects.argmin(axis=1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": batch["score"],
                    "reason": pa.array(STATISTICS).take(reason_indices),
                    "value": features[np.arange(len(features)), reason_indices],
                    "usual": baseline[reason_indices],
                    "effects": pa.StructArray.from_arrays(list(effects.T), STATISTICS),
                }
            )

    effect_fields = ", ".join(f"{name}: double" for name in STATISTICS)
    schema = "doc_id bigint, score double, reason string, value float, usual float"
    return scored_df.filter(~meets_threshold).mapInArrow(
        explain_batches, f"{schema}, effects struct<{effect_fields}>"
    )


def threshold_report(
    scores: DataFrame, labels: DataFrame, n_steps: int = 100
) -> DataFrame:
    """Report the retained count, precision and recall for each ``threshold`` from 0 to 1.

    ``scores`` must have one row per document. ``n_kept`` counts all documents at or above the
    threshold. ``precision`` and ``recall`` are computed from ``labels``, which should be held out,
    and are null where undefined. Multiple labels for a document are averaged. Only the totals for
    the ``n_steps`` bins are shuffled to a single partition.
    """
    if n_steps < 1:
        raise ValueError(f"there must be at least 1 step, got {n_steps}")
    labels_by_doc = labels.filter(all_not_null("doc_id", "quality")).groupBy("doc_id")
    positive_rates = labels_by_doc.agg(
        F.avg((F.col("quality") > 0).cast("double")).alias("good")
    )
    # Round, then compare: flooring would put a score of 0.57 in bin 56 due to floating-point error.
    nearest_step = F.round(F.col("score") * n_steps).cast("bigint")
    step = (
        nearest_step - (F.col("score") < nearest_step / n_steps).cast("bigint")
    ).alias("step")
    binned_scores = scores.filter(all_not_null("doc_id", "score")).select(
        "doc_id", step
    )
    step_totals = (
        join_on_unique_keys(binned_scores, positive_rates, ["doc_id"], "left")
        .unionByName(
            scores.sparkSession.range(n_steps + 1).toDF("step"),
            allowMissingColumns=True,
        )
        .groupBy("step")
        .agg(F.count("doc_id"), F.count("good"), zero_if_null(F.sum("good")))
        .toDF("step", "n", "n_labelled", "n_good")
    )
    cumulative_window = Window.orderBy(F.desc("step"))
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    true_positives = F.sum("n_good").over(cumulative_window)
    return step_totals.select(
        (F.col("step") / n_steps).alias("threshold"),
        F.sum("n").over(cumulative_window).alias("n_kept"),
        F.try_divide(true_positives, F.sum("n_labelled").over(cumulative_window)).alias(
            "precision"
        ),
        F.try_divide(true_positives, F.sum("n_good").over(full_window)).alias("recall"),
    )


def _to_feature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([batch[name].to_numpy() for name in STATISTICS])
