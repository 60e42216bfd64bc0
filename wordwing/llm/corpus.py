"""Table schemas, readers and document deduplication for a training corpus."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordwing.plans.ordering import top_per_group
from wordwing.plans.skew import count_rows_per_key

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<double>",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# A word is a run of any characters other than the six ASCII whitespace characters.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the corpus tables from ``data_dir``."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def deduplicate_by_id(
    df: DataFrame, id_column: str = "doc_id", content_column: str = "text"
) -> DataFrame:
    """Return one row per id, using the deduplication rule shared by all operators.

    Rows with a null id are dropped. Among rows with the same id, the one with the greatest value in
    ``content_column`` is kept. If there are no duplicates, only the ids are shuffled.
    """
    df = df.filter(F.col(id_column).isNotNull())
    if count_rows_per_key(df, [id_column]).filter(F.col("n_rows") > 1).isEmpty():
        return df
    nested_df = df.select(F.col(id_column).alias("id"), F.struct("*").alias("row"))
    order = [F.col("row")[content_column].desc(), F.to_json("row")]
    return top_per_group(nested_df, ["id"], order, 1).select("row.*")


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")


def document_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``sanitized_text``, then apply ``deduplicate_by_id``."""
    return deduplicate_by_id(
        docs.select(F.col("doc_id").cast("bigint"), sanitized_text())
    )
