"""A naive Bayes topic classifier whose model is a DataFrame, so it scales to the full vocabulary.

The model has one row per observed (term, topic) pair. Counts are smoothed towards the topic's share
of the training text, which prevents bias towards large topics and gives every unseen pair a weight
of 0.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordwing.functions.numeric import all_not_null
from wordwing.plans.scratch import materialize
from wordwing.plans.skew import lookup_join

# Pseudo-count added to each term.
SMOOTHING = 12.0
# Sentinel term, never a real one. It is added once per document; its weights are the topic priors.
PRIOR_TERM = ""


def _extract_term_features(forward_index: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode each document's terms, with the log-scaled term frequency as ``strength``."""
    prior = F.struct(
        F.lit(PRIOR_TERM).alias("term"), F.lit(1).cast("bigint").alias("freq")
    )
    terms = forward_index.select(*keep_cols, F.inline(F.array_append("counts", prior)))
    return terms.withColumn("strength", F.log1p("freq")).drop("freq")


def _training_labels(labels: DataFrame) -> DataFrame:
    return labels.filter(~F.col("held_out") & all_not_null("topic")).select(
        "line_id", "topic"
    )


def fit(forward_index: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit the model (``term``, ``topic``, ``weight``) on the labels that are not held out."""
    term_topic_totals = materialize(
        _extract_term_features(
            forward_index.join(_training_labels(labels), "line_id"), "topic"
        )
        .groupBy("term", "topic")
        .agg(F.sum("strength").alias("mass"))
    )
    share = F.col("mass") / term_topic_totals.select(F.sum("mass")).scalar()
    topic_totals = term_topic_totals.groupBy("topic").agg(F.sum("mass").alias("mass"))
    weight = F.when(F.col("term") == PRIOR_TERM, F.log2("mass")).otherwise(
        F.log1p(F.col("mass") / (SMOOTHING * F.col("share")))
    )
    with_shares = lookup_join(
        term_topic_totals, topic_totals.select("topic", share.alias("share")), ["topic"]
    )
    return with_shares.select("term", "topic", weight.alias("weight"))


def _to_fixed_point(value: Column) -> Column:
    """Scale to an integer so sums are order-independent and identical documents score equally."""
    return (value * 1e6).cast("bigint")


def predict(forward_index: DataFrame, model: DataFrame) -> DataFrame:
    """Return each document's most likely ``topic``, which is null only if the model is empty."""
    return (
        lookup_join(
            _extract_term_features(forward_index, "line_id"), model, ["term"], "left"
        )
        .groupBy("line_id", "topic")
        .agg(F.sum(_to_fixed_point(F.col("strength") * F.col("weight"))).alias("score"))
        .groupBy("line_id")
        .agg(F.max_by("topic", F.struct("score", "topic")).alias("topic"))
    )


def exclude_training_docs(forward_index: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents that are not in the training set."""
    return forward_index.join(_training_labels(labels), "line_id", "left_anti")


def held_out_accuracy(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row with the number of labeled held-out documents and the accuracy on them."""
    ground_truth = labels.filter(
        F.col("held_out") & all_not_null("topic")
    ).withColumnRenamed("topic", "label")
    is_correct = (F.col("topic") == F.col("label")).cast("int")
    return predictions.join(ground_truth, "line_id").agg(
        F.count("*").alias("n_held_out"), F.avg(is_correct).alias("accuracy")
    )
