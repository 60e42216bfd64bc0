"""Streaming jobs that maintain word counts, the inverted index, search alerts and search trends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordwing.functions.text import STANDARD_ANALYZER, Analyzer
from wordwing.jobs import editable_index
from wordwing.operators import index, search, term_lists, words
from wordwing.plans.ordering import top_per_group
from wordwing.plans.skew import ensure_min_partitions
from wordwing.sources.documents import parse_documents
from wordwing.sources.keyed_table import KeyedTable
from wordwing.sources.tables import read_with_schema
from wordwing.streaming import runner
from wordwing.streaming.runner import AVAILABLE_NOW, Pace


def _get_word_counts_table(spark: SparkSession, output_path: str) -> KeyedTable:
    return KeyedTable(spark, f"{output_path}/counts", ["word"])


def follow_word_counts(
    spark: SparkSession, input_path: str, output_path: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Incrementally update a word count table as text files arrive."""
    table = _get_word_counts_table(spark, output_path)

    def apply_batch(updated_counts_df: DataFrame, batch_id: int) -> None:
        # These are totals, not increments, so upserting a replayed batch is idempotent.
        table.upsert(updated_counts_df, batch=batch_id)

    counts_df = words.word_counts(runner.read_line_stream(spark, input_path, pace))
    return runner.start(counts_df, output_path, apply_batch, pace)


def read_word_counts(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the current word counts written by ``follow_word_counts``."""
    return _get_word_counts_table(spark, output_path).read()


def _get_index_table(spark: SparkSession, output_path: str) -> KeyedTable:
    return KeyedTable(spark, f"{output_path}/index", ["term"])


def follow_index(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    pace: Pace = AVAILABLE_NOW,
    analyzer: Analyzer = STANDARD_ANALYZER,
) -> StreamingQuery:
    """Incrementally update the top-20 inverted index as dump lines are appended to a table.

    Each batch rewrites only the terms it contains. Every new document changes every term's IDF, so
    IDF is not stored; it is computed at read time from the document count in the same commit.
    """
    table = _get_index_table(spark, output_path)

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not runner.is_batch_pending(table, batch_id):
            return
        forward_index_df, n_docs = index.Corpus.of(
            parse_documents(ensure_min_partitions(batch_df, "line_id")), analyzer
        )
        postings_df = index.postings(forward_index_df)
        terms_df = term_lists.build(postings_df, index.TIE_BREAK_COLUMNS)
        if table.exists():
            terms_df = term_lists.extend_term_lists(
                table.read(matching=postings_df.select("term")), terms_df
            )
        table.upsert(
            terms_df, batch=batch_id, n_docs=table.notes().get("n_docs", 0) + n_docs
        )

    lines_df = runner.read_table_stream(spark, input_path, "doc_lines", pace)
    return runner.start(lines_df, output_path, apply_batch, pace)


def read_followed_index(spark: SparkSession, output_path: str) -> DataFrame:
    """Read each indexed term with its ``df``, ``idf`` and top documents (``top_line_ids``)."""
    table = _get_index_table(spark, output_path)
    version = table.version()
    terms_df = table.read(version)
    idf = index.idf(table.commit(version).notes["n_docs"])
    top_line_ids = term_lists.top_entry_values("line_id")
    return terms_df.select(
        "term", "df", idf.alias("idf"), top_line_ids.alias("top_line_ids")
    )


def follow_edits(
    spark: SparkSession, edits_path: str, index_path: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Merge streaming edits, which may be out of order, into an index built by ``create_index``."""

    def apply_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # The index tracks the latest edit for each ID, so replaying a batch is a no-op.
        editable_index.merge_edits(batch_df, index_path)

    edits_df = runner.read_table_stream(spark, edits_path, "doc_edits", pace)
    return runner.start(edits_df, index_path, apply_batch, pace)


def _get_alerts_table(spark: SparkSession, output_path: str) -> KeyedTable:
    return KeyedTable(spark, f"{output_path}/alerts", ["edit_id", "saved_id"])


def follow_alerts(
    spark: SparkSession,
    edits_path: str,
    saved_path: str,
    output_path: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Write an alert whenever an incoming document version contains all terms of a saved search."""
    table = _get_alerts_table(spark, output_path)
    saved_searches_df = read_with_schema(spark, saved_path, "saved_searches")

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        matches_df = search.find_term_matches(
            batch_df.withColumnRenamed("body", "text"), saved_searches_df
        )
        alerts_df = matches_df.filter("has_all").select(
            "edit_id", "saved_id", "doc_key", "edited_at"
        )
        runner.upsert_batch_once(table, alerts_df, batch_id)

    edits_df = runner.read_table_stream(spark, edits_path, "doc_edits", pace)
    doc_versions_df = edits_df.filter(F.col("body").isNotNull())
    return runner.start_deduplicated(
        doc_versions_df, "edit_id", output_path, apply_batch, pace
    )


def read_alerts(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the alerts written so far by ``follow_alerts``."""
    return _get_alerts_table(spark, output_path).read()


def _get_trends_table(spark: SparkSession, output_path: str) -> KeyedTable:
    return KeyedTable(spark, f"{output_path}/trends", ["window_start"])


def follow_search_trends(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    window: str = "6 hours",
    k: int = 10,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain the top ``k`` search terms per tumbling window from a streaming search log."""
    counts_table = KeyedTable(
        spark, f"{output_path}/counts", ["day", "window_start", "term"], ["day"]
    )
    trends_table = _get_trends_table(spark, output_path)

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        term = F.explode(F.array_distinct(STANDARD_ANALYZER.terms("phrase")))
        terms_df = batch_df.withColumn("term", term)
        increments_df = terms_df.groupBy(*counts_table.keys).agg(
            F.count("*").alias("n")
        )
        runner.upsert_batch_once(
            counts_table,
            runner.add_stored_totals(increments_df, counts_table),
            batch_id,
        )
        window_counts_df = counts_table.read(
            matching=batch_df.select("day", "window_start")
        )
        top_terms_df = top_per_group(
            window_counts_df, ["window_start"], [F.col("n").desc(), "term"], k
        )
        runner.upsert_batch_once(
            trends_table,
            top_terms_df.select("window_start", "rank", "term", "n"),
            batch_id,
        )

    searches_df = (
        runner.read_table_stream(spark, input_path, "searches", pace)
        .select(
            "search_id",
            F.window("searched_at", window).start.alias("window_start"),
            "phrase",
        )
        .withColumn("day", F.to_date("window_start"))
    )
    return runner.start_deduplicated(
        searches_df, "search_id", output_path, apply_batch, pace
    )


def read_search_trends(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the current top terms per window written by ``follow_search_trends``."""
    return _get_trends_table(spark, output_path).read()
