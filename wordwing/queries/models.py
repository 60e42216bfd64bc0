"""Queries that fit models to flight delays and the document dump."""

from pyspark.sql import DataFrame, SparkSession

from wordwing.jobs import models as jobs
from wordwing.models import (
    carrier_effects,
    change_points,
    delay_regression,
    route_forecast,
)
from wordwing.plans.scratch import new_scratch_path
from wordwing.queries.delays import FLOWN_CTE, read_flights
from wordwing.queries.index import dump_path
from wordwing.sources.tables import table_path


def late_arrival_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict late-arrival probability for flights from 2008 on, training on earlier flights."""
    output_path = new_scratch_path(spark, "late_arrivals")
    return jobs.predict_late_arrivals(
        spark, table_path(data_dir, "flights"), output_path
    )


def arrival_delay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress arrival delay on departure delay, taxi time and distance for each carrier."""
    return delay_regression.fit_per_carrier(read_flights(spark, data_dir))


def carrier_adjusted_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each carrier's monthly delay, both raw and adjusted for airport and day effects."""
    return carrier_effects.compute_adjusted_delays(read_flights(spark, data_dir))


def carrier_delay_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each carrier's arrival delays into stable periods, ignoring month boundaries."""
    return change_points.segment_delay_periods(read_flights(spark, data_dir))


def route_delay_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each route's delay for its next operating day."""
    return route_forecast.forecast_routes(read_flights(spark, data_dir))


ROUTE_FORECAST_SQL = f"""
WITH RECURSIVE {FLOWN_CTE},
series AS (
    SELECT origin, dest, list(mean ORDER BY flight_date) AS means
    FROM (SELECT origin, dest, flight_date, sum(delay) / count(*) AS mean FROM flown GROUP BY ALL)
    GROUP BY ALL HAVING count(*) >= 10
),
smoothed(origin, dest, alpha, n_days, level, squares) AS (
    SELECT origin, dest, unnest({list(route_forecast.ALPHAS)}::DOUBLE[]), 1, means[1], 0::DOUBLE
    FROM series
    UNION ALL
    SELECT origin, dest, alpha, n_days + 1, level + alpha * (means[n_days + 1] - level),
           squares + (means[n_days + 1] - level) ** 2
    FROM smoothed JOIN series USING (origin, dest) WHERE n_days < len(means)
)
SELECT origin, dest, n_days, alpha, sqrt(squares / (n_days - 1)) AS rmse, level AS forecast
FROM smoothed JOIN series USING (origin, dest) WHERE n_days = len(means)
QUALIFY row_number() OVER (PARTITION BY origin, dest ORDER BY round(rmse, 6), alpha) = 1
"""


def missed_connection_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate missed-connection risk per airport and layover, and the minimum safe layover."""
    output_path = new_scratch_path(spark, "connection_risk")
    return jobs.learn_connection_risk(
        spark, table_path(data_dir, "flights"), output_path
    )


def doc_topic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a topic for each document outside the labelled training set."""
    labels_path = table_path(data_dir, "doc_topics")
    output_path = new_scratch_path(spark, "topic_classifier")
    return jobs.classify_topics(spark, dump_path(data_dir), labels_path, output_path)


def doc_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 12 clusters using unsupervised clustering."""
    return jobs.cluster_documents(
        spark, dump_path(data_dir), new_scratch_path(spark, "clusters")
    )


def doc_latent_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each document into a 20-dimensional latent space."""
    return jobs.reduce_dimensions(
        spark, dump_path(data_dir), new_scratch_path(spark, "latent")
    )


def doc_topic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each document's distribution over 12 topics, with its dominant topic's top terms."""
    return jobs.discover_topics(
        spark, dump_path(data_dir), new_scratch_path(spark, "topics")
    )
