"""Small test corpora. All text is synthetic."""

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wordwing.llm.corpus import TABLES

LONG_TEXT = " ".join(f"long{n}" for n in range(60_000))

# Null, empty and very long texts, a duplicate row, an id with conflicting texts, and a null id.
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\v\f"),
    (-4, "Élan\xa0vital 😀 \x00\x1c"),
    (-5, "twice"),
    (-5, "twice"),
    (-6, "lesser"),
    (-6, "more"),
    (-7, LONG_TEXT),
    (None, "nameless"),
]
# Expected text for each doc_id after deduplicating EDGE_CASE_ROWS.
EDGE_CASE_TEXTS = {
    doc_id: text or "" for doc_id, text in EDGE_CASE_ROWS if doc_id is not None
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "id row rank score size weight target kept spans n_rows n_words n_tokens key".split()


def create_padded_df(spark, schema, rows):
    """Create a DataFrame from ``rows``, padding missing trailing columns with nulls."""
    struct_type = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(arrow_table).coalesce(3)


def table(spark, table_name, rows):
    """Create a corpus table DataFrame with extra columns that collide with output column names."""
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))
    return create_padded_df(spark, TABLES[table_name], rows).withColumns(extra_columns)


def create_docs_with_edge_cases(spark, texts):
    """Return ``texts`` (ids from 0) plus the edge cases, as a DataFrame and an id-to-text dict."""
    rows = list(enumerate(texts))
    return (
        table(spark, "documents", rows + EDGE_CASE_ROWS),
        dict(rows) | EDGE_CASE_TEXTS,
    )


def split_words(text):
    """Split ``text`` on ASCII whitespace and return the words as bytes."""
    return text.encode().split()


def random_words(rng, n_words, vocabulary=5000):
    """Generate random words that contain only letters."""
    digits_to_letters = str.maketrans("0123456789", "bdfgklnprs")
    return [
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(n_words)
    ]
