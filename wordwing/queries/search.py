"""Search and document similarity queries over ``doc_lines``."""

from pyspark.sql import DataFrame, SparkSession

from wordwing.functions.text import LETTERS_PATTERN, STOP_WORDS, Analyzer
from wordwing.jobs import editable_index, retrieval
from wordwing.jobs import index as jobs
from wordwing.operators import (
    index,
    missing_terms,
    search,
    similarity,
    snippets,
    vectors,
)
from wordwing.plans.scratch import new_scratch_path
from wordwing.queries.index import (
    EDITED_CTE,
    INDEX_CTE,
    TOKENIZE_SQL,
    WORD_TOKEN_PATTERN,
    read_dump_documents,
    dump_path,
)
from wordwing.sources.tables import read_table, table_path

SAVED_CTE = f"""{INDEX_CTE},
saved AS (
    SELECT saved_id, {TOKENIZE_SQL} AS phrase_terms
    FROM (SELECT saved_id, phrase AS text FROM saved_searches)
),
wanted AS (SELECT saved_id, unnest(list_distinct(phrase_terms)) AS term FROM saved)"""


def index_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents per logged search, using the stored top-20 index."""
    index_path = new_scratch_path(spark, "index")
    jobs.build_index(spark, dump_path(data_dir), index_path)
    return jobs.answer_searches(spark, index_path, table_path(data_dir, "searches"))


INDEX_SEARCH_SQL = f"""
WITH {INDEX_CTE},
asked AS (
    SELECT DISTINCT search_id, unnest({TOKENIZE_SQL}) AS term
    FROM (SELECT search_id, phrase AS text FROM searches)
),
scores AS (
    SELECT search_id, line_id, sum(tfidf) AS score
    FROM asked JOIN weights USING (term) WHERE rank <= 20 GROUP BY ALL
)
SELECT search_id,
       (row_number() OVER (PARTITION BY search_id ORDER BY round(score, 9) DESC, line_id))::INT
           AS rank,
       line_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""


def edited_corpus_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 20 documents per logged search after merging ``doc_edits``."""
    input_paths = (
        table_path(data_dir, name) for name in ("doc_lines", "doc_edits", "searches")
    )
    return editable_index.search_edited_dump(
        spark, *input_paths, new_scratch_path(spark, "index")
    )


RANKED_SCORES_SQL = """
SELECT search_id,
       (row_number() OVER (PARTITION BY search_id ORDER BY round(score, 9) DESC, doc_key))::INT
           AS rank,
       doc_key, score
FROM {} WHERE score > 0"""

RANKED_CTE = f"""
asked AS (
    SELECT DISTINCT search_id, unnest({TOKENIZE_SQL}) AS term
    FROM (SELECT search_id, phrase AS text FROM searches)
),
scores AS (
    SELECT search_id, line_id, doc_key, sum(tfidf) AS score
    FROM asked JOIN weights USING (term) GROUP BY ALL
),
ranked AS ({RANKED_SCORES_SQL.format("scores")})"""

EDITED_CORPUS_SEARCH_SQL = (
    f"WITH {EDITED_CTE}, {RANKED_CTE} FROM ranked WHERE rank <= 20"
)


def search_ranking_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that ``doc_edits`` moves into, out of or within a logged search's top 10."""
    index_path = new_scratch_path(spark, "index")
    editable_index.create_index(
        spark, dump_path(data_dir), index_path, postings_only=True
    )
    editable_index.apply_edits(spark, table_path(data_dir, "doc_edits"), index_path)
    return retrieval.compare_rankings(
        spark, index_path, table_path(data_dir, "searches"), since=1
    )


BEST_RANKS_SQL = f"""{RANKED_CTE}
SELECT search_id, doc_key, min(rank) FROM ranked WHERE rank <= 10 GROUP BY ALL"""

RANKING_CHANGES_SQL = f"""
WITH earlier (search_id, doc_key, old_rank) AS (WITH {INDEX_CTE}, {BEST_RANKS_SQL}),
later (search_id, doc_key, new_rank) AS (WITH {EDITED_CTE}, {BEST_RANKS_SQL})
SELECT search_id, doc_key, old_rank, new_rank,
       CASE WHEN old_rank IS NULL THEN 'entered' WHEN new_rank IS NULL THEN 'left'
            WHEN new_rank < old_rank THEN 'rose' ELSE 'fell' END AS change
FROM earlier FULL JOIN later USING (search_id, doc_key) WHERE old_rank IS DISTINCT FROM new_rank
"""


def feedback_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each logged search by pseudo-relevance feedback and return the top 10 documents."""
    index_path = new_scratch_path(spark, "index")
    editable_index.create_index(
        spark, dump_path(data_dir), index_path, postings_only=True
    )
    return retrieval.expand_searches(
        spark, index_path, table_path(data_dir, "searches")
    )


FEEDBACK_SEARCH_SQL = f"""
WITH {INDEX_CTE}, {RANKED_CTE},
leaders AS (SELECT DISTINCT search_id, doc_key FROM ranked WHERE rank <= 5),
keywords AS (
    FROM (SELECT doc_key, term, round(max(freq * idf), 9) AS salience
          FROM weights WHERE df > 1 AND idf > 0 GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY doc_key ORDER BY salience DESC, term) <= 20
),
ballots AS (
    SELECT search_id, term, count(*) AS votes, max(salience) AS salience
    FROM leaders JOIN keywords USING (doc_key) GROUP BY ALL
),
added AS (
    SELECT search_id, term, 0.5::DOUBLE * votes / 5 AS weight,
           row_number() OVER (PARTITION BY search_id ORDER BY votes DESC, salience DESC, term) AS n
    FROM ballots ANTI JOIN asked USING (search_id, term) QUALIFY n <= 5
),
widened AS (SELECT search_id, term, weight FROM added UNION ALL SELECT *, 1 FROM asked),
rescored AS (
    SELECT search_id, line_id, doc_key, sum(weight * tfidf) AS score
    FROM widened JOIN weights USING (term) GROUP BY ALL
),
lists AS (SELECT search_id, list(term ORDER BY n) AS terms FROM added GROUP BY ALL)
SELECT search_id, rank, doc_key, score, coalesce(terms, []) AS added_terms
FROM ({RANKED_SCORES_SQL.format("rescored")}) LEFT JOIN lists USING (search_id) WHERE rank <= 10
"""


# Also splits on digits and underscores. Keeps "not" because it changes the meaning of a phrase.
LETTERS_ONLY_ANALYZER = Analyzer(
    LETTERS_PATTERN, tuple(word for word in STOP_WORDS if word != "not")
)


def custom_reindex_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching documents per logged search under the standard and letters-only analyzers."""
    searches_path = table_path(data_dir, "searches")
    output_path = new_scratch_path(spark, "indexes")
    return jobs.reindex(
        spark, dump_path(data_dir), searches_path, output_path, LETTERS_ONLY_ANALYZER
    )


TOKENIZE_LETTERS_SQL = rf"""
list_filter(list_transform(regexp_extract_all(coalesce(text, ''), '{LETTERS_PATTERN}'),
                           lambda t: lower(t)),
            lambda t: length(t) >= 3 AND t NOT IN {LETTERS_ONLY_ANALYZER.stop_words}
                      AND regexp_matches(t, '^\p{{L}}'))"""
INDEX_MATCHES_SQL = f"""
WITH {INDEX_CTE},
asked AS (
    SELECT search_id, unnest({TOKENIZE_SQL}) AS term FROM (SELECT *, phrase AS text FROM searches)
)
SELECT DISTINCT search_id, line_id, true AS found FROM asked JOIN weights USING (term)
WHERE rank <= 20"""
SEARCH_REACH_SQL = f"""
WITH reach AS (
    SELECT search_id, standard.found AS in_standard, custom.found AS in_custom
    FROM ({INDEX_MATCHES_SQL}) standard
    FULL JOIN ({INDEX_MATCHES_SQL.replace(TOKENIZE_SQL, TOKENIZE_LETTERS_SQL)}) custom
    USING (search_id, line_id)
)
SELECT search_id, count(in_standard) AS n_standard, count(in_custom) AS n_custom,
       count(*) FILTER (in_standard AND in_custom) AS n_both
FROM (SELECT DISTINCT search_id FROM searches) LEFT JOIN reach USING (search_id) GROUP BY search_id
"""


def unanswered_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return search terms that match no document, ranked by search count."""
    searches = read_table(spark, data_dir, "searches")
    return missing_terms.find_unmatched_terms(
        read_dump_documents(spark, data_dir), searches
    )


UNANSWERED_TERMS_SQL = f"""
WITH {INDEX_CTE},
asked AS (
    SELECT DISTINCT search_id, unnest({TOKENIZE_SQL}) AS term
    FROM (SELECT search_id, phrase AS text FROM searches)
)
SELECT term, count(*) AS n_searches, row_number() OVER (ORDER BY count(*) DESC, term) AS rank
FROM asked ANTI JOIN dictionary USING (term) GROUP BY term
"""


def search_spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to three indexed terms within edit distance 2 of each unmatched search term."""
    searches = read_table(spark, data_dir, "searches")
    return missing_terms.suggest_spellings(
        read_dump_documents(spark, data_dir), searches
    )


def cosine_ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents per saved search by cosine similarity."""
    corpus = index.Corpus.of(read_dump_documents(spark, data_dir))
    return search.cosine_search(corpus, read_table(spark, data_dir, "saved_searches"))


COSINE_SEARCH_SQL = f"""
WITH {SAVED_CTE},
doc_vectors AS (
    SELECT line_id, term, tfidf / sqrt(sum(tfidf * tfidf) OVER (PARTITION BY line_id)) AS d
    FROM weights WHERE idf > 0
),
phrase_vectors AS (
    SELECT saved_id, term, idf / sqrt(sum(idf * idf) OVER (PARTITION BY saved_id)) AS q
    FROM wanted JOIN dictionary USING (term) WHERE idf > 0
),
scores AS (
    SELECT saved_id, line_id, sum(d * q) AS score
    FROM doc_vectors JOIN phrase_vectors USING (term) GROUP BY ALL
)
SELECT saved_id,
       (row_number() OVER (PARTITION BY saved_id ORDER BY round(score, 9) DESC, line_id))::INT
           AS rank,
       line_id, score
FROM scores QUALIFY rank <= 20
"""


def all_terms_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents that contain any, and all, of each saved search's terms."""
    saved_searches = read_table(spark, data_dir, "saved_searches")
    return search.count_matching_documents(
        read_dump_documents(spark, data_dir), saved_searches
    )


MATCH_COUNTS_SQL = f"""
WITH {SAVED_CTE},
held AS (
    SELECT saved_id, line_id, count(*) AS n_held FROM wanted JOIN counted USING (term) GROUP BY ALL
)
SELECT saved_id, n_terms, count(line_id) AS n_any, count(*) FILTER (n_held = n_terms) AS n_all,
       min(line_id) FILTER (n_held = n_terms) AS first_line_id
FROM (SELECT saved_id, len(list_distinct(phrase_terms))::INT AS n_terms FROM saved)
LEFT JOIN held USING (saved_id)
GROUP BY saved_id, n_terms
"""


def phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain a saved search's terms consecutively and in order."""
    saved_searches = read_table(spark, data_dir, "saved_searches")
    return search.find_phrase_matches(
        read_dump_documents(spark, data_dir), saved_searches
    )


PHRASE_HITS_SQL = f"""
WITH {SAVED_CTE},
places AS (
    SELECT line_id, unnest(terms) AS term, generate_subscripts(terms, 1) AS pos FROM sequences
),
steps AS (
    SELECT saved_id, len(phrase_terms) AS n_terms, unnest(phrase_terms) AS term,
           generate_subscripts(phrase_terms, 1) AS step
    FROM saved
),
hits AS (
    SELECT saved_id, line_id, pos - step + 1 AS hit FROM places JOIN steps USING (term)
    GROUP BY saved_id, line_id, hit, n_terms HAVING count(*) = n_terms
)
SELECT saved_id, line_id, count(*) AS n_hits, min(hit)::INT AS first_pos FROM hits GROUP BY ALL
"""


def related_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 related documents per document, based on shared top-20 posting lists."""
    corpus = index.Corpus.of(read_dump_documents(spark, data_dir))
    return similarity.find_related_documents(
        index.build_weighted_index(corpus, drop_zero_idf=True)
    )


RELATED_DOCS_SQL = f"""
WITH {INDEX_CTE},
listed AS (FROM weights WHERE rank <= 20),
scores AS (
    SELECT a.line_id, b.line_id AS other_line_id, sum(a.tfidf * b.tfidf) AS score
    FROM listed a JOIN listed b ON a.term = b.term AND a.line_id <> b.line_id GROUP BY ALL
)
SELECT line_id,
       (row_number() OVER (PARTITION BY line_id ORDER BY round(score, 6) DESC, other_line_id))::INT
           AS rank,
       other_line_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 5
"""


def approx_similar_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find document pairs with TF-IDF cosine similarity >= 0.7; a few pairs may be missed."""
    corpus = index.Corpus.of(read_dump_documents(spark, data_dir))
    return similarity.find_similar_pairs(vectors.build_unit_vectors(corpus))


def search_snippets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the shortest snippet covering all matched terms, per saved search and document."""
    saved_searches = read_table(spark, data_dir, "saved_searches")
    return snippets.extract_snippets(
        read_dump_documents(spark, data_dir), saved_searches
    )


SNIPPETS_SQL = f"""
WITH {SAVED_CTE},
pieces AS (
    SELECT line_id, unnest(runs) AS run, generate_subscripts(runs, 1) AS place
    FROM (SELECT line_id, regexp_extract_all(text, '(?s){WORD_TOKEN_PATTERN}|.') AS runs FROM dump)
),
hits AS (
    SELECT saved_id, line_id, term, last_pos - length(run)::INT + 1 AS first_pos, last_pos
    FROM (SELECT *, (sum(length(run)) OVER (PARTITION BY line_id ORDER BY place))::INT AS last_pos
          FROM pieces)
    JOIN wanted ON term = lower(run)
),
nearest AS (
    SELECT saved_id, line_id, a.first_pos AS start_pos, b.term, min(b.last_pos) AS last_pos
    FROM hits a JOIN hits b USING (saved_id, line_id) WHERE b.first_pos >= a.first_pos GROUP BY ALL
),
passages AS (
    SELECT saved_id, line_id, start_pos, count(*)::INT AS n_found, max(last_pos) AS end_pos
    FROM nearest GROUP BY ALL
),
shortest AS (
    FROM passages QUALIFY row_number() OVER (
        PARTITION BY saved_id, line_id ORDER BY n_found DESC, end_pos - start_pos, start_pos) = 1
)
SELECT saved_id, line_id, n_found, start_pos, text[start_pos:end_pos] AS snippet
FROM shortest JOIN dump USING (line_id)
"""
