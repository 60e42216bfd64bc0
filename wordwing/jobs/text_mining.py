"""Text mining jobs over a document dump: snippets, frequent term sets and word segmentation."""

from pyspark.sql import DataFrame, SparkSession

from wordwing.functions.text import STANDARD_ANALYZER, Analyzer
from wordwing.operators import segmentation, snippets, term_sets
from wordwing.sources import files
from wordwing.sources.documents import read_documents
from wordwing.sources.outputs import publish_table, write_text
from wordwing.sources.tables import read_with_schema


def write_snippets(
    spark: SparkSession,
    input_path: str,
    saved_searches_path: str,
    output_path: str,
    analyzer: Analyzer = STANDARD_ANALYZER,
) -> DataFrame:
    """Write the shortest passage containing the search terms, per saved search and matching document."""
    files.require_path_absent(spark, output_path)
    saved_searches = read_with_schema(spark, saved_searches_path, "saved_searches")
    passages = snippets.extract_snippets(
        read_documents(spark, input_path), saved_searches, analyzer
    )
    return publish_table(passages, output_path)


def find_term_sets(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    min_docs: int = 20,
    min_share: float = 0.1,
    analyzer: Analyzer = STANDARD_ANALYZER,
) -> DataFrame:
    """Write the closed frequent term sets, i.e. those with no superset of equal support.

    A set must occur in at least ``min_docs`` documents and at least ``min_share`` of all documents.
    """
    files.require_path_absent(spark, output_path)
    documents = read_documents(spark, input_path, numbered=False)
    closed_sets = term_sets.mine_closed_term_sets(
        documents, min_docs, min_share, analyzer
    )
    return publish_table(closed_sets, output_path)


def space_out_dump(
    spark: SparkSession,
    input_path: str,
    spaced_path: str,
    output_path: str,
    run_pattern: str = segmentation.UNSPACED_PATTERN,
) -> DataFrame:
    """Segment unspaced scripts into space-separated words and write a dump any index job can read.

    The lexicon and word probabilities are learned from the dump at ``spaced_path``. By default,
    runs of Chinese, Japanese, Thai, Lao, Khmer and Burmese are segmented. Lines that are not valid
    documents are dropped.
    """
    with files.new_output(spark, output_path) as staging_path:
        lexicon = segmentation.Lexicon.of(
            read_documents(spark, spaced_path, numbered=False)
        )
        segmented = segmentation.insert_word_boundaries(
            read_documents(spark, input_path), lexicon, run_pattern
        )
        write_text(segmented.select("doc_key", "text"), staging_path)
    return read_documents(spark, output_path, numbered=False).drop("line_id")
