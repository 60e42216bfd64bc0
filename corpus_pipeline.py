"""Build a training mix from raw documents: filter, deduplicate, decontaminate and resample.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory, and
processes the full output of the previous stage. All stages preserve their input columns.
Rows with a null ``doc_id`` are dropped, and rows that share a ``doc_id`` are deduplicated as
described in ``wordwing.llm.corpus.deduplicate_by_id``. Other nulls and empty texts pass through
unchanged, a very long text is loaded in full by a single task, and empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordwing.llm import (
    decontamination,
    mixing,
    near_duplicates,
    queries,
    repeats,
    toxicity,
)
from wordwing.llm.corpus import deduplicate_by_id, read_table
from wordwing.plans.scratch import new_scratch_path
from wordwing.plans.skew import anti_join
from wordwing.plans.workspace import workspace

# Minimum length, in words, of a repeated passage to remove.
PASSAGE_WORDS = 50


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with toxicity >= 0.5, using a model trained on labelled data in ``sf_dir``."""
    scores = toxicity.score_toxicity(docs, queries.train_toxicity_model(spark, sf_dir))
    return _exclude_rejected(docs, scores.filter("score >= 0.5"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` per near-duplicate cluster (80% five-word shingle overlap)."""
    return _exclude_rejected(
        docs, near_duplicates.cluster_near_duplicates(docs).filter("not kept")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of a repeated passage, and drop documents left empty as a result.

    Whole documents are deduplicated upstream, so the remaining repeats are boilerplate and
    quotations. No occurrence is more canonical than another, so none is kept.
    """
    return repeats.remove_repeats_from_docs(docs, PASSAGE_WORDS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item long enough to rule out a chance match."""
    leaks = decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return _exclude_rejected(docs, leaks.filter("not short"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to the default mix, numbering repeats in ``epoch``."""
    weights = mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return mixing.mix_sources(docs, weights, queries.MIX_CONFIG)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each result as Parquet.

    The final mix remains in the shared checkpoint directory until the application exits.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_path = new_scratch_path(spark, "mix")
    *cleaning_stages, (_, final_stage) = STAGES
    with workspace(spark) as work:
        for _, stage in cleaning_stages:
            docs = work.save(stage(spark, docs, sf_dir))
        mixed_df = final_stage(spark, docs, sf_dir)
        mixed_df.write.parquet(output_path)
    return spark.read.schema(mixed_df.schema).parquet(output_path)


def _exclude_rejected(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    filtered_df = anti_join(deduplicate_by_id(docs), rejected_df.select("doc_id"))
    return filtered_df.select(*(F.col(f"`{name}`") for name in docs.columns))
