"""Jobs that validate, count and index a document dump."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wordwing.functions.text import STANDARD_ANALYZER, Analyzer
from wordwing.operators import index, search
from wordwing.operators.index import DOCS_PER_TERM
from wordwing.plans.skew import count_rows_per_key, salted_join
from wordwing.sources import files
from wordwing.sources.documents import classify_line, parse_documents, read_documents
from wordwing.sources.lines import read_lines
from wordwing.sources.outputs import publish_table, read_text, write_parquet, write_text
from wordwing.sources.tables import read_with_schema

# The count file has a single line: this label, a tab and the number of documents.
COUNT_LABEL = "Count:"
INDEX_COLUMNS = ("term", "rank", "line_id", "doc_key", "freq", "tf", "idf", "tfidf")
# Sidecar file that stores the analyzer settings used to tokenize the indexed text.
ANALYZER_FILE = "_analyzer.json"


def validate_dump(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Split a dump into a table of valid documents and a quarantine table of invalid lines.

    Returns each line's ``verdict``, plus each document's length and the number sharing its id.
    """
    files.require_path_absent(spark, output_path)
    lines = read_lines(spark, input_path, numbered=True)
    classified = lines.select(
        "line_id", "file_name", "line", classify_line().alias("verdict")
    )
    outputs = {
        "documents": parse_documents(lines),
        "quarantine": classified.filter(F.col("verdict") != "ok"),
    }
    with files.new_output(spark, output_path) as staging_path:
        for name, df in outputs.items():
            write_parquet(df, f"{staging_path}/{name}")
    documents, quarantine = (
        spark.read.schema(df.schema).parquet(f"{output_path}/{name}")
        for name, df in outputs.items()
    )
    accepted = documents.select(
        "line_id",
        F.lit("ok").alias("verdict"),
        "doc_key",
        F.length("text").cast("bigint").alias("n_chars"),
    )
    key_counts = count_rows_per_key(documents, ["doc_key"])
    report = salted_join(accepted, key_counts, ["doc_key"], counts=key_counts).select(
        *accepted.columns, F.col("n_rows").alias("n_same_key")
    )
    return report.unionByName(
        quarantine.select("line_id", "verdict"), allowMissingColumns=True
    )


def count_documents(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Count the documents in a dump and write a count file for use by ``build_index``."""
    count_df = read_documents(spark, input_path, numbered=False).select(
        F.lit(COUNT_LABEL).alias("label"), F.count("*").alias("n")
    )
    with files.new_output(spark, output_path) as staging_path:
        write_text(count_df, staging_path)
    return read_text(spark, output_path, count_df.schema)


def read_document_count(spark: SparkSession, count_path: str) -> int:
    """Return the number in a count file, raising if it is missing, incomplete or malformed."""
    if not (files.is_file(spark, count_path) or files.is_complete(spark, count_path)):
        raise FileNotFoundError(f"there is no finished document count at {count_path}")
    return _read_stored_count(spark, count_path)


def _read_stored_count(spark: SparkSession, count_path: str) -> int:
    lines = [row.value for row in spark.read.text(count_path).take(2)]
    count_match = re.fullmatch(rf"{COUNT_LABEL}\t([0-9]+)", "\n".join(lines))
    if count_match is None:
        raise ValueError(
            f"{count_path} must be one line of {COUNT_LABEL!r}, a tab and a number; found {lines}"
        )
    return int(count_match[1])


def write_posting_text(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    docs_per_term: int = DOCS_PER_TERM,
    analyzer: Analyzer = STANDARD_ANALYZER,
) -> DataFrame:
    """Write the inverted index as sorted text: one line per term, with its top-ranked documents.

    Set ``docs_per_term`` to 0 for no limit. The job then fails if a line would exceed 2 GB;
    ``build_full_index`` has no such limit.
    """
    forward_index = index.build_forward_index(
        read_documents(spark, input_path, numbered=False), analyzer
    )
    top_postings = index.get_top_postings(
        forward_index, docs_per_term, tie_break=["doc_key"]
    )
    lines = index.format_posting_lines(top_postings, docs_per_term).orderBy("term")
    with files.new_output(spark, output_path) as staging_path:
        write_text(lines, staging_path)
    return read_text(spark, output_path, lines.schema)


def build_index(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    count_path: str | None = None,
    docs_per_term: int = DOCS_PER_TERM,
    analyzer: Analyzer = STANDARD_ANALYZER,
) -> DataFrame:
    """Write the tf-idf index as a table, using the document count at ``count_path`` if given.

    The analyzer settings are stored with the index and reused at query time.
    """
    with files.new_output(spark, output_path) as staging_path:
        n_docs = read_document_count(spark, count_path) if count_path else None
        corpus = index.Corpus.of(read_documents(spark, input_path), analyzer)
        if n_docs is not None:
            corpus = _with_stored_count(corpus, n_docs, count_path)
        schema = _write_index(corpus, analyzer, docs_per_term, staging_path)
    return spark.read.schema(schema).parquet(output_path)


def _with_stored_count(
    corpus: index.Corpus, n_docs: int, count_path: str
) -> index.Corpus:
    if n_docs < corpus.n_docs:
        violation = (
            index.term_totals(corpus.forward).filter(F.col("df") > n_docs).first()
        )
        if violation:
            raise ValueError(
                f"{count_path} counts {n_docs} documents, but {violation.df} hold {violation.term!r};"
                " the count is not of this dump"
            )
    return index.Corpus(corpus.forward, n_docs)


def _write_index(
    corpus: index.Corpus, analyzer: Analyzer, k: int, path: str
) -> StructType:
    index_df = index.build_weighted_index(corpus, k).select(*INDEX_COLUMNS)
    write_parquet(index_df, path)
    files.write_note(
        index_df.sparkSession, f"{path}/{ANALYZER_FILE}", analyzer.to_json()
    )
    return index_df.schema


def _open_index(spark: SparkSession, path: str) -> tuple[DataFrame, Analyzer]:
    index_df = spark.read.parquet(path)
    return index_df, Analyzer.from_json(
        files.read_small_file(spark, f"{path}/{ANALYZER_FILE}")
    )


def count_then_index(
    spark: SparkSession,
    input_path: str,
    count_path: str,
    output_path: str,
    docs_per_term: int = DOCS_PER_TERM,
    analyzer: Analyzer = STANDARD_ANALYZER,
) -> DataFrame:
    """Count the documents, then index them using the stored count. A completed count is reused.

    A count that lacks only its completion marker is also reused, since its line is written to
    ``count_path`` atomically.
    """
    files.require_path_absent(spark, output_path)
    if not files.exists(spark, count_path):
        count_documents(spark, input_path, count_path)
    elif not (files.is_file(spark, count_path) or files.is_complete(spark, count_path)):
        _read_stored_count(spark, count_path)
        files.mark_complete(spark, count_path)
    return build_index(
        spark, input_path, output_path, count_path, docs_per_term, analyzer
    )


def build_full_index(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    block_size: int = 1000,
    analyzer: Analyzer = STANDARD_ANALYZER,
) -> DataFrame:
    """Write the index with no per-term limit, as a table of ranked posting blocks."""
    files.require_path_absent(spark, output_path)
    forward_index = index.Corpus.of(read_documents(spark, input_path), analyzer).forward
    return publish_table(
        index.build_posting_blocks(forward_index, block_size), output_path
    )


def answer_searches(
    spark: SparkSession, index_path: str, searches_path: str
) -> DataFrame:
    """Run logged searches against an index from ``build_index``, using its stored analyzer."""
    index_df, analyzer = _open_index(spark, index_path)
    searches = read_with_schema(spark, searches_path, "searches")
    return search.search_index(index_df, searches, analyzer=analyzer)


def reindex(
    spark: SparkSession,
    input_path: str,
    searches_path: str,
    output_path: str,
    analyzer: Analyzer = STANDARD_ANALYZER,
) -> DataFrame:
    """Index a dump with a custom token pattern and stop words, and compare search coverage.

    Writes the ``standard`` and ``custom`` indexes. Returns, per logged search, the number of
    documents that its terms match in each index and in both.
    """
    analyzers = {"standard": STANDARD_ANALYZER, "custom": analyzer}
    with files.new_output(spark, output_path) as staging_path:
        documents = read_documents(spark, input_path)
        for name, index_analyzer in analyzers.items():
            _write_index(
                index.Corpus.of(documents, index_analyzer),
                index_analyzer,
                DOCS_PER_TERM,
                f"{staging_path}/{name}",
            )
    indexes = {name: _open_index(spark, f"{output_path}/{name}") for name in analyzers}
    return search.compare_index_coverage(
        read_with_schema(spark, searches_path, "searches"), **indexes
    )
