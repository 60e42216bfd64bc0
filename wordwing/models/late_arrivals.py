"""Logistic regression for the probability of a late arrival, using only schedule features."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordwing.functions.clock import minute_of_day
from wordwing.functions.numeric import sum_or_zero
from wordwing.operators.flights import LATE_THRESHOLD_MINUTES, flown
from wordwing.plans.scratch import materialize_and_measure

# All features are known before departure and are treated as categorical.
FEATURES = ("unique_carrier", "origin", "dest", "hour", "month", "weekday")
# Strength of the L2 prior that shrinks each category's coefficient towards zero.
PRIOR_STRENGTH = 20.0
# Fitting raises an error if it has not converged after this many iterations.
MAX_STEPS = 1000
AUC_BINS = 10_000


def build_examples(flights: DataFrame) -> DataFrame:
    """Return ``record_id``, ``flight_date``, the features and ``late`` for each flown record."""
    schedule_features = {
        "hour": F.floor(minute_of_day("crs_dep_time") / 60),
        "month": F.month("flight_date"),
        "weekday": F.weekday("flight_date"),
    }
    is_late = (F.col("arr_delay_minutes") >= LATE_THRESHOLD_MINUTES).alias("late")
    return (
        flown(flights)
        .withColumns(schedule_features)
        .withColumns({name: F.concat(F.lit(f"{name}="), name) for name in FEATURES})
        .select("record_id", "flight_date", *FEATURES, is_late)
        .distinct()
    )


def fit(training: DataFrame, max_steps: int = MAX_STEPS) -> PipelineModel:
    """Fit the model, aggregating identical examples into far fewer weighted rows.

    Each category gets its own coefficient; null and unseen categories get none. One late and one
    on-time pseudo-example, each with weight 0.5 and placeholder categories, are added so that a
    model can be fitted even if the training set is empty or all its examples are identical.
    """
    aggregated = training.groupBy(
        *FEATURES, F.col("late").cast("double").alias("label")
    ).agg(F.count("*").cast("double").alias("weight"))
    pseudo_examples = training.sparkSession.range(0, 2, 1, 1).select(
        F.col("id").cast("double").alias("label"),
        F.lit(0.5).alias("weight"),
        *(F.lit("none").alias(name) for name in FEATURES),
    )
    weighted, metrics = materialize_and_measure(
        aggregated.unionByName(pseudo_examples), weight=F.sum("weight")
    )
    index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in FEATURES] for suffix in ("number", "flags")
    )
    encoding_stages = [
        StringIndexer(
            inputCols=list(FEATURES), outputCols=index_cols, handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(inputCols=one_hot_cols, outputCol="features"),
    ]
    regression = LogisticRegression(
        weightCol="weight",
        regParam=PRIOR_STRENGTH / metrics["weight"],
        standardization=False,
        maxIter=max_steps,
        tol=1e-4,
    )
    model = Pipeline(stages=[*encoding_stages, regression]).fit(weighted)
    if model.stages[-1].summary.totalIterations >= max_steps:
        raise RuntimeError(f"the regression did not converge in {max_steps} steps")
    return model


def predict(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Return ``record_id``, the true label ``late`` and the predicted ``p_late`` per example."""
    p_late = vector_to_array("probability")[1]
    return model.transform(examples).select("record_id", "late", p_late.alias("p_late"))


def quality(predictions: DataFrame) -> DataFrame:
    """Return one row with the flight count, late rate, mean prediction, Brier score and ROC AUC.

    The AUC is binned to avoid sorting the predictions: those that fall into the same one of
    ``AUC_BINS`` equal-width bins count as ties.
    """
    label = F.col("late").cast("int")
    bins = predictions.groupBy(F.floor(F.col("p_late") * AUC_BINS).alias("bin")).agg(
        F.count("*").alias("n"),
        F.sum(label).cast("double").alias("n_late"),
        F.sum("p_late").alias("predicted"),
        F.sum((F.col("p_late") - label) ** 2).alias("squared_error"),
    )
    n_on_time = F.col("n") - F.col("n_late")
    on_time_below = F.sum(n_on_time).over(Window.orderBy("bin")) - n_on_time / 2
    concordant_pairs = F.sum(F.col("n_late") * F.col("punctual_below"))
    return bins.withColumn("punctual_below", on_time_below).agg(
        sum_or_zero("n").alias("n_flights"),
        (F.sum("n_late") / F.sum("n")).alias("late_share"),
        (F.sum("predicted") / F.sum("n")).alias("mean_p_late"),
        (F.sum("squared_error") / F.sum("n")).alias("brier_score"),
        F.try_divide(concordant_pairs, F.sum("n_late") * F.sum(n_on_time)).alias("auc"),
    )
