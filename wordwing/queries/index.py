"""Queries that build and maintain the TF-IDF index over ``doc_lines`` and ``documents``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordwing.functions.text import COMPOUND_TOKEN_PATTERN, STOP_WORDS, Analyzer
from wordwing.jobs import editable_index, index_upkeep
from wordwing.jobs import index as jobs
from wordwing.operators import index, posting_blocks, term_sets
from wordwing.plans.scratch import new_scratch_path
from wordwing.sources.documents import read_documents
from wordwing.sources.tables import read_table, spread, table_path

# DuckDB has no Unicode word class, so define it explicitly, including circled and squared letters.
WORD_TOKEN_PATTERN = (
    r"[\p{L}\p{M}\p{Nd}\p{Nl}\p{Pc}\x{200C}\x{200D}\x{24B6}-\x{24E9}"
    r"\x{1F130}-\x{1F149}\x{1F150}-\x{1F169}\x{1F170}-\x{1F189}]+"
)
COMPOUND_RUN = f"{WORD_TOKEN_PATTERN}(?:[''-]{WORD_TOKEN_PATTERN})*"
TERM_FILTER_SQL = rf"""
length(t) >= 3 AND t NOT IN {STOP_WORDS} AND regexp_full_match(t, '\p{{L}}[^_0-9]*')"""
TOKENIZE_SQL = f"""
list_filter(list_transform(regexp_extract_all(coalesce(text, ''), '{WORD_TOKEN_PATTERN}'),
                           lambda t: lower(t)),
            lambda t: {TERM_FILTER_SQL})"""

DUMP_CTE = """
dump_lines AS (SELECT line_id, string_split(rtrim(line, chr(9)), chr(9)) AS parts FROM doc_lines),
dump AS (
    SELECT line_id, parts[1] AS doc_key, parts[2] AS text FROM dump_lines WHERE len(parts) = 2
)"""

WEIGHTS_CTE = f"""
sequences AS (SELECT line_id, doc_key, {TOKENIZE_SQL} AS terms FROM docs),
counted AS (
    SELECT line_id, doc_key, term, count(*) AS freq
    FROM (SELECT line_id, doc_key, unnest(terms) AS term FROM sequences) GROUP BY ALL
),
postings AS (
    SELECT *, max(freq) OVER (PARTITION BY line_id) AS max_freq,
           0.5 + 0.5 * (freq / max_freq) AS tf
    FROM counted
),
dictionary AS (
    SELECT *, ln(n_docs // df) AS idf
    FROM (SELECT term, count(*) AS df, sum(freq)::BIGINT AS total_freq,
                 (SELECT count(*) FROM docs) AS n_docs
          FROM counted GROUP BY term)
),
weights AS (
    SELECT *, tf * idf AS tfidf,
           (row_number() OVER (PARTITION BY term ORDER BY tf DESC, doc_key, line_id))::INT AS rank
    FROM postings JOIN dictionary USING (term)
)"""

INDEX_CTE = f"{DUMP_CTE}, docs AS (FROM dump), {WEIGHTS_CTE}"

BIGRAMS_CTE = f"""{INDEX_CTE},
neighbours AS (
    SELECT * FROM (SELECT unnest(terms) AS term, unnest(terms[2:]) AS next_term FROM sequences)
    WHERE next_term IS NOT NULL
)"""


def dump_path(data_dir: str) -> str:
    """Return the path to the document dump."""
    return table_path(data_dir, "doc_lines")


def read_dump_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents from the dump."""
    return read_documents(spark, dump_path(data_dir))


def word_top_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents per word in ``documents``, with TF, IDF and TF-IDF."""
    documents = spread(read_table(spark, data_dir, "documents"), "doc_id").select(
        "doc_id", "text"
    )
    top_docs = index.build_weighted_index(
        index.Corpus.of(documents), tie_break=["doc_id"]
    )
    return top_docs.select(
        F.col("term").alias("word"), "rank", "doc_id", "freq", "tf", "idf", "tfidf"
    )


WORD_TOP_DOCS_SQL = f"""
WITH docs AS (SELECT doc_id AS line_id, doc_id AS doc_key, text FROM documents), {WEIGHTS_CTE}
SELECT term AS word, rank, line_id AS doc_id, freq, tf, idf, tfidf FROM weights WHERE rank <= 20
"""


def doc_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each dump line and report duplicate document IDs."""
    return jobs.validate_dump(
        spark, dump_path(data_dir), new_scratch_path(spark, "checked_dump")
    )


DOC_LINE_VERDICTS_SQL = f"""
WITH {DUMP_CTE}
SELECT line_id, 'ok' AS verdict, doc_key, length(text) AS n_chars,
       count(*) OVER (PARTITION BY doc_key) AS n_same_key
FROM dump
UNION ALL
SELECT line_id, if(len(parts) > 2, 'extra_tabs', 'no_content'), NULL, NULL, NULL
FROM dump_lines WHERE len(parts) <> 2
"""


def doc_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents in the dump and read the result back from the count file."""
    return jobs.count_documents(
        spark, dump_path(data_dir), new_scratch_path(spark, "count")
    )


DOC_COUNT_SQL = f"WITH {DUMP_CTE} SELECT 'Count:' AS label, count(*) AS n FROM dump"


def tfidf_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each term's top 20 postings as text and read back the sorted output."""
    return jobs.write_posting_text(
        spark, dump_path(data_dir), new_scratch_path(spark, "postings")
    )


POSTING_TEXT_SQL = f"""
WITH {INDEX_CTE},
listed AS (
    SELECT *, (1000000 * (max_freq + freq) + max_freq) // (2 * max_freq) AS millionths
    FROM weights WHERE rank <= 20
)
SELECT term, string_agg(printf('%s:%d.%06d', doc_key, millionths // 1000000, millionths % 1000000),
                        chr(9) ORDER BY rank) AS postings
FROM listed GROUP BY term
"""


def count_then_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weighted top-20 index from a document count persisted by an upstream job."""
    output_dir = new_scratch_path(spark, "chained")
    return jobs.count_then_index(
        spark, dump_path(data_dir), f"{output_dir}/count", f"{output_dir}/index"
    )


WEIGHTED_INDEX_SQL = f"""
WITH {INDEX_CTE}
SELECT term, rank, line_id, doc_key, freq, tf, idf, tfidf FROM weights WHERE rank <= 20
"""


def doc_term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the raw count and augmented term frequency of each term in each document."""
    postings = index.postings(
        index.build_forward_index(read_dump_documents(spark, data_dir))
    )
    return postings.select("line_id", "term", "doc_key", "freq", "max_freq", "tf")


TERM_FREQUENCIES_SQL = f"""
WITH {INDEX_CTE} SELECT line_id, term, doc_key, freq, max_freq, tf FROM postings
"""


def term_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's document frequency, total frequency and inverse document frequency."""
    return index.term_statistics(read_dump_documents(spark, data_dir))


TERM_STATISTICS_SQL = (
    f"WITH {INDEX_CTE} SELECT *, ln(n_docs / df) AS idf_real FROM dictionary"
)


def full_posting_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full inverted index in blocks of 1,000 postings and read the table back."""
    return jobs.build_full_index(
        spark, dump_path(data_dir), new_scratch_path(spark, "full_index")
    )


POSTING_BLOCKS_SQL = f"""
WITH {INDEX_CTE},
placed AS (
    SELECT *, row_number() OVER (PARTITION BY term ORDER BY tf DESC, line_id) AS place FROM weights
)
SELECT term, ((place - 1) // 1000)::INT AS block_no, df,
       list(struct_pack(line_id, freq, tf) ORDER BY place) AS postings
FROM placed GROUP BY ALL
"""


def custom_pattern_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count terms using a token pattern that preserves hyphenated words and contractions."""
    analyzer = Analyzer(pattern=COMPOUND_TOKEN_PATTERN, stop_words=STOP_WORDS)
    return index.term_totals(
        index.build_forward_index(read_dump_documents(spark, data_dir), analyzer)
    )


COMPOUND_TERMS_SQL = f"""
WITH {DUMP_CTE},
tokens AS (SELECT line_id, lower(unnest(regexp_extract_all(text, '{COMPOUND_RUN}'))) AS t FROM dump)
SELECT t AS term, count(DISTINCT line_id) AS df, count(*) AS total_freq
FROM tokens WHERE {TERM_FILTER_SQL} GROUP BY t
"""


def next_term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bigrams and compute the probability of the second term given the first."""
    return index.next_term_probabilities(read_dump_documents(spark, data_dir))


NEXT_TERM_SHARES_SQL = f"""
WITH {BIGRAMS_CTE}
SELECT term, next_term, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY term) AS share
FROM neighbours GROUP BY term, next_term
"""


def doc_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 terms per document by TF-IDF."""
    return index.extract_keywords(index.Corpus.of(read_dump_documents(spark, data_dir)))


KEYWORDS_SQL = f"""
WITH {INDEX_CTE}
SELECT line_id,
       (row_number() OVER (PARTITION BY line_id ORDER BY round(tfidf, 9) DESC, term))::INT AS rank,
       term, tfidf
FROM (SELECT line_id, term, tfidf FROM weights WHERE tfidf > 0)
QUALIFY rank <= 10
"""


def index_apply_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the dump, merge in ``doc_edits`` and return the updated index."""
    index_path = new_scratch_path(spark, "editable_index")
    editable_index.create_index(spark, dump_path(data_dir), index_path)
    return editable_index.apply_edits(
        spark, table_path(data_dir, "doc_edits"), index_path
    )


EDITED_CTE = f"""{DUMP_CTE},
last_edits AS (
    FROM doc_edits
    QUALIFY row_number() OVER (PARTITION BY doc_key ORDER BY edited_at DESC, edit_id DESC) = 1
),
docs AS (
    SELECT 'line ' || line_id AS line_id, doc_key, text
    FROM dump ANTI JOIN last_edits USING (doc_key)
    UNION ALL
    SELECT 'edit ' || edit_id, doc_key, body FROM last_edits WHERE body IS NOT NULL
),
{WEIGHTS_CTE}"""

EDITED_INDEX_SQL = f"""
WITH {EDITED_CTE}
SELECT term, df, idf, list(doc_key ORDER BY rank) AS top_keys
FROM weights WHERE rank <= 20 GROUP BY ALL
"""


def frequent_term_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine closed frequent term sets with support of at least 20 documents and 10% of the corpus."""
    return term_sets.mine_closed_term_sets(read_dump_documents(spark, data_dir))


CLOSED_TERM_SETS_SQL = f"""
WITH RECURSIVE {INDEX_CTE},
threshold AS (SELECT greatest(20, (count(*) + 9) // 10) AS least_docs FROM docs),
frequent AS MATERIALIZED (
    SELECT term, least_docs,
           string_agg(if(list_contains(terms, term), '1', '0'), '' ORDER BY line_id)::BIT AS holders
    FROM dictionary, threshold, sequences WHERE df >= least_docs GROUP BY ALL
),
sets(terms, holders) AS (
    SELECT [term], holders FROM frequent
    UNION ALL
    SELECT list_append(terms, term), sets.holders & frequent.holders
    FROM sets JOIN frequent ON term > terms[-1]
    WHERE bit_count(sets.holders & frequent.holders) >= least_docs
)
SELECT array_to_string(terms, ' ') AS terms, len(sets.terms)::INT AS n_terms,
       bit_count(holders) AS support
FROM sets QUALIFY n_terms = max(len(sets.terms)) OVER (PARTITION BY holders)
"""


def index_compaction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``doc_edits`` to the stored index, compact it and return all postings."""
    index_path = new_scratch_path(spark, "editable_index")
    editable_index.create_index(
        spark, dump_path(data_dir), index_path, postings_only=True
    )
    editable_index.apply_edits(spark, table_path(data_dir, "doc_edits"), index_path)
    index_upkeep.compact_index(spark, index_path)
    return posting_blocks.postings(editable_index.Snapshot(spark, index_path).blocks())


EDITED_POSTINGS_SQL = f"WITH {EDITED_CTE} SELECT term, doc_key, tf FROM postings"
