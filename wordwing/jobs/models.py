"""Jobs that fit a model and write it, its results and a report to a new output directory."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordwing.models import (
    change_points,
    clusters,
    connection_risk,
    late_arrivals,
    latent,
    topic_classifier,
    topics,
)
from wordwing.models.term_matrix import TermMatrix
from wordwing.operators import index, vectors
from wordwing.plans.skew import lookup_join
from wordwing.sources import files
from wordwing.sources.documents import read_documents
from wordwing.sources.outputs import publish_table, read_parquet, write_parquet
from wordwing.sources.tables import read_with_schema

# Train/test split: flight models are trained on earlier dates and evaluated on the rest.
CUTOFF_DATE = date(2008, 1, 1)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    write_parquet(df, path)
    return read_parquet(df.sparkSession, path, df.schema)


def predict_late_arrivals(
    spark: SparkSession, flights_path: str, output_path: str, cutoff: date = CUTOFF_DATE
) -> DataFrame:
    """Train a late-arrival classifier, and score flights from ``cutoff`` on with the saved model.

    Writes ``model``, ``predictions`` and ``quality``.
    """
    examples = late_arrivals.build_examples(
        read_with_schema(spark, flights_path, "flights")
    )
    is_training = F.col("flight_date") < F.lit(cutoff)
    with files.new_output(spark, output_path) as staging_path:
        late_arrivals.fit(examples.filter(is_training)).save(f"{staging_path}/model")
        model = PipelineModel.load(f"{staging_path}/model")
        predictions = late_arrivals.predict(model, examples.filter(~is_training))
        metrics = late_arrivals.quality(
            _write_and_reload(predictions, f"{staging_path}/predictions")
        )
        write_parquet(metrics, f"{staging_path}/quality")
    return read_parquet(spark, f"{output_path}/predictions", predictions.schema)


def find_delay_shifts(
    spark: SparkSession,
    flights_path: str,
    output_path: str,
    min_days: int = 7,
    strictness: float = 2.0,
) -> DataFrame:
    """Detect change points in each airline's average delay, and write the periods between them.

    A period spans at least ``min_days`` operating days. A higher ``strictness`` finds fewer shifts.
    """
    files.require_path_absent(spark, output_path)
    flights = read_with_schema(spark, flights_path, "flights")
    return publish_table(
        change_points.segment_delay_periods(flights, min_days, strictness), output_path
    )


def learn_connection_risk(
    spark: SparkSession,
    flights_path: str,
    output_path: str,
    cutoff: date = CUTOFF_DATE,
    safe_risk: float = 0.05,
    layover_bounds: tuple[int, ...] = connection_risk.LAYOVER_BOUNDS,
) -> DataFrame:
    """Estimate the probability of a missed connection, and the shortest safe layover per airport.

    Layovers are bucketed by ``layover_bounds``, in minutes. Writes ``model`` and ``quality``, the
    evaluation metrics for connections from ``cutoff`` on.
    """
    flights = read_with_schema(spark, flights_path, "flights")
    model = connection_risk.fit(flights, cutoff, safe_risk, layover_bounds)
    with files.new_output(spark, output_path) as staging_path:
        write_parquet(
            connection_risk.quality(_write_and_reload(model, f"{staging_path}/model")),
            f"{staging_path}/quality",
        )
    return read_parquet(spark, f"{output_path}/model", model.schema)


def classify_topics(
    spark: SparkSession, input_path: str, labels_path: str, output_path: str
) -> DataFrame:
    """Train a topic classifier on editors' labels, and apply the saved model to other documents.

    Writes ``model``, ``predictions`` and ``quality``, the accuracy on held-out labels.
    """
    labels = read_with_schema(spark, labels_path, "doc_topics")
    with files.new_output(spark, output_path) as staging_path:
        forward_index = index.Corpus.of(read_documents(spark, input_path)).forward
        model = _write_and_reload(
            topic_classifier.fit(forward_index, labels), f"{staging_path}/model"
        )
        unseen_docs = topic_classifier.exclude_training_docs(forward_index, labels)
        predictions = _write_and_reload(
            topic_classifier.predict(unseen_docs, model), f"{staging_path}/predictions"
        )
        write_parquet(
            topic_classifier.held_out_accuracy(predictions, labels),
            f"{staging_path}/quality",
        )
    return read_parquet(spark, f"{output_path}/predictions", predictions.schema)


@contextmanager
def _open_matrix_and_vocabulary(
    spark: SparkSession, input_path: str
) -> Iterator[tuple[TermMatrix, DataFrame]]:
    corpus = index.Corpus.of(read_documents(spark, input_path))
    with TermMatrix.of(vectors.build_unit_vectors(corpus)).in_place() as matrix:
        yield matrix, vectors.vocabulary(corpus).hint("merge")


def reduce_dimensions(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    dimensions: int = 20,
    tolerance: float = latent.TOLERANCE,
) -> DataFrame:
    """Reduce the documents' tf-idf vectors to a few latent dimensions for semantic search.

    Writes ``directions`` (weights per term) and ``documents`` (latent coordinates).
    """
    with (
        files.new_output(spark, output_path) as staging_path,
        _open_matrix_and_vocabulary(spark, input_path) as (matrix, vocabulary),
    ):
        latent_space = latent.fit(matrix, dimensions, tolerance)
        directions = vocabulary.join(latent_space.directions, "id").select(
            "term", "vector"
        )
        documents = latent_space.coordinates.toDF("line_id", "latent")
        write_parquet(directions.toDF("term", "weights"), f"{staging_path}/directions")
        write_parquet(documents, f"{staging_path}/documents")
    return read_parquet(spark, f"{output_path}/documents", documents.schema)


def cluster_documents(
    spark: SparkSession, input_path: str, output_path: str, k: int = 12
) -> DataFrame:
    """Group the documents into ``k`` clusters by their tf-idf vectors.

    Writes ``documents`` (cluster assignments) and ``clusters`` (size and top terms).
    """
    with (
        files.new_output(spark, output_path) as staging_path,
        _open_matrix_and_vocabulary(spark, input_path) as (matrix, vocabulary),
    ):
        assignments, term_sums = clusters.fit(matrix, k)
        cluster_sizes = assignments.groupBy("cluster").agg(
            F.count("*").alias("n_documents")
        )
        top_terms = clusters.leading_terms(term_sums, vocabulary, "cluster")
        documents = assignments.toDF("line_id", "cluster")
        write_parquet(
            cluster_sizes.join(top_terms, "cluster"), f"{staging_path}/clusters"
        )
        write_parquet(documents, f"{staging_path}/documents")
    return read_parquet(spark, f"{output_path}/documents", documents.schema)


def discover_topics(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    k: int = 12,
    tolerance: float = topics.TOLERANCE,
) -> DataFrame:
    """Fit an unsupervised topic model with ``k`` topics.

    Writes ``topics`` (top terms), ``terms`` (probability per topic) and ``documents`` (topic
    mixture). Returns the documents with the top terms of their dominant topic.
    """
    with (
        files.new_output(spark, output_path) as staging_path,
        _open_matrix_and_vocabulary(spark, input_path) as (matrix, vocabulary),
    ):
        term_probabilities, topic_mixtures = topics.fit(matrix, k, tolerance)
        top_terms = clusters.leading_terms(term_probabilities, vocabulary, "topic")
        terms = vocabulary.join(term_probabilities, "id").select("term", "vector")
        documents = topic_mixtures.select("id", "vector", clusters.argmax())
        documents = documents.toDF("line_id", "topic_mix", "topic")
        write_parquet(top_terms, f"{staging_path}/topics")
        write_parquet(terms.toDF("term", "probabilities"), f"{staging_path}/terms")
        write_parquet(documents, f"{staging_path}/documents")
    docs_with_terms = lookup_join(
        read_parquet(spark, f"{output_path}/documents", documents.schema),
        read_parquet(spark, f"{output_path}/topics", top_terms.schema),
        ["topic"],
    )
    return docs_with_terms.select("line_id", "topic_mix", "topic", "leading_terms")
