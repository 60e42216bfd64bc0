"""Predefined queries over a directory of corpus tables, with reference queries in DuckDB SQL."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordwing.llm import (
    backoff,
    chat,
    chat_digests,
    decontamination,
    impact_search,
    lexical_search,
    licences,
    manifest,
    mixing,
    near_duplicates,
    quality,
    quality_review,
    repeats,
    token_counts,
    toxicity,
)
from wordwing.llm.boosting import Forest
from wordwing.llm.corpus import WORD, read_table
from wordwing.llm.minhash import SimilarityConfig
from wordwing.plans.skew import lookup_join

# Default mix: source weights cycle through 5, 2 and 1, with a budget of 1.5x the corpus size.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_CONFIG = mixing.MixConfig(budget=1.5, max_epochs=2)

_WORDS_SQL = f"""
    SELECT doc_id, source, regexp_extract_all(coalesce(text, ''), '{WORD}') AS words FROM documents
"""


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing a benchmark item, verbatim or with different numbers and names."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 100th embedding by quantised inner product."""
    vector = impact_search.quantise("embedding", 1024).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    query_vectors = vectors.filter("vec_id % 100 = 0").withColumnRenamed(
        "vec_id", "query_id"
    )
    return impact_search.search(
        impact_search.build_index(vectors), query_vectors, k=10, skip_own=True
    )


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 10
"""


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with two-word shingle Jaccard >= 0.8."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates.cluster_near_duplicates(
        docs, SimilarityConfig(shingle_words=2)
    )


NEAR_DUPLICATE_CLASSES_SQL = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '{WORD}') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
), shingles AS (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word) OVER (PARTITION BY doc_id ORDER BY place)) AS shingle
    FROM placed QUALIFY place < n OR n = 1
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n_shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n_shared >= 80 * (a.n + b.n - n_shared)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, flagging those over a 1,024-token context limit."""
    counts = token_counts.count_tokens(read_table(spark, data_dir, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def _is_held_out(n_folds: int = 5, fold: int = 0) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == fold


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents, holding out 20% for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return toxicity.fit_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, toxic spans, and whether its label was held out."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(docs, train_toxicity_model(spark, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "spans",
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licence families declared in each document."""
    docs = read_table(spark, data_dir, "documents")
    return licences.scan_licences(docs, licences.fit_licence_model(docs))


def chat_training_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as text and segments, and validate its role order."""
    turns = chat.format_turns(read_table(spark, data_dir, "conversations"))
    return lookup_join(
        chat.join_turns(turns), chat.validate_conversations(turns), ["conv_id"]
    )


def conversation_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each conversation's turns and loss text, as parsed back from its formatted text."""
    return chat_digests.format_and_digest(read_table(spark, data_dir, "conversations"))


CONVERSATION_DIGESTS_SQL = r"""
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text
    FROM conversations
), placed AS (
    SELECT *, row_number() OVER talk AS place, lag(role, 1, '-') OVER talk || '>' || role AS step,
        if(role = 'assistant', text, '') AS trained,
        length(text) + len(regexp_extract_all(text, '\\|</?s>|\[(/?(SYS|INST|ROLE)|REPLY)\]'))
            + CASE WHEN role IN ('system', 'assistant') THEN 11 WHEN role = 'user' THEN 13
                ELSE 14 + length(role) + len(regexp_extract_all(role, '\W')) END AS n_chars
    FROM turns WINDOW talk AS (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, text)
)
SELECT conv_id, count(*) AS n_turns,
    sha256(string_agg(role || chr(10) || text || chr(10), '' ORDER BY place)) AS turns_sha256,
    sum(length(trained))::BIGINT AS loss_chars,
    sha256(string_agg(trained, '' ORDER BY place)) AS loss_sha256,
    3 + sum(n_chars)::BIGINT AS formatted_chars,
    bool_and(step IN ('->system', '->user', 'system>user', 'user>assistant', 'assistant>user',
        'assistant>tool', 'tool>assistant', 'tool>tool')) AS valid_order
FROM placed GROUP BY conv_id
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count the default mix samples from each document, and its source's target."""
    docs = read_table(spark, data_dir, "documents")
    plan = mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_CONFIG
    )
    sampled_words = (F.col("size") * F.col("repeats")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "repeats"
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram backoff model of all other documents (leave-one-out)."""
    return backoff.score_leave_one_out(read_table(spark, data_dir, "documents"))


BACKOFF_SCORES_SQL = f"""
WITH split AS ({_WORDS_SQL}), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), grams AS (
    SELECT *, lag(word) OVER doc AS previous, lag(word, 2) OVER doc AS earlier
    FROM placed WINDOW doc AS (PARTITION BY doc_id ORDER BY place)
), counted AS (
    SELECT doc_id, place,
        greatest(count(*) OVER () - count(*) OVER (PARTITION BY doc_id), 1) AS c0,
        count(*) OVER (PARTITION BY word) - count(*) OVER (PARTITION BY word, doc_id) AS c1,
        count(previous) OVER (PARTITION BY previous, word)
            - count(previous) OVER (PARTITION BY previous, word, doc_id) AS c2,
        count(earlier) OVER (PARTITION BY earlier, previous, word)
            - count(earlier) OVER (PARTITION BY earlier, previous, word, doc_id) AS c3
    FROM grams
), scored AS (
    SELECT doc_id, c1, least(place, 3) - sign(c1) - sign(c2) - sign(c3) AS steps,
        CASE WHEN c3 > 0 THEN c3 / lag(c2) OVER doc WHEN c2 > 0 THEN c2 / lag(c1) OVER doc
            ELSE greatest(c1, 1) / c0 END AS ratio
    FROM counted WINDOW doc AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(ratio) AS n_words, count(*) FILTER (c1 = 0) AS n_unseen,
    coalesce(sum(steps), 0)::BIGINT AS n_backoffs,
    coalesce(sum(ln(ratio) + steps * ln(0.4)), 0) AS log_score,
    exp(-avg(ln(ratio) + steps * ln(0.4))) AS perplexity
FROM split LEFT JOIN scored USING (doc_id) GROUP BY doc_id
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word windows, and return word counts and a hash of the remaining text."""
    deduplicated_df = repeats.remove_repeats(
        read_table(spark, data_dir, "documents"), window=35
    )
    normalized_text = F.array_join(F.regexp_extract_all("text", F.lit(WORD), 0), " ")
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


REMOVE_REPEATS_SQL = f"""
WITH split AS ({_WORDS_SQL}), placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS passage
    FROM placed
), flagged AS (
    SELECT *, place + 34 <= n AND count(*) OVER (PARTITION BY passage) > 1 AS opens FROM windows
), covered AS (
    SELECT doc_id, place, word, bool_or(opens) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 34 PRECEDING AND CURRENT ROW) AS removed
    FROM flagged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a model trained with 25% of the labels held out."""
    docs, held_out, model = _fit_quality(spark, data_dir)
    predicted = (F.col("score") >= 0.7).cast("int").alias("predicted")
    scores = quality.score_quality(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def quality_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the retained count and held-out precision and recall for each quality threshold."""
    docs, held_out, model = _fit_quality(spark, data_dir)
    labels = read_table(spark, data_dir, "labels").filter(held_out)
    return quality_review.threshold_report(quality.score_quality(docs, model), labels)


def quality_rejections(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Return the documents below a quality threshold, with the statistics that explain why."""
    docs, _, model = _fit_quality(spark, data_dir)
    return quality_review.explain_rejections(docs, model, threshold)


def _fit_quality(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Column, Forest]:
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(n_folds=4, fold=2)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    return docs, held_out, quality.fit_quality_model(docs, labels)


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    items = read_table(spark, data_dir, "benchmark").withColumnRenamed(
        "item_id", "query_id"
    )
    ranked = lexical_search.rank_documents(
        read_table(spark, data_dir, "documents"), items
    )
    return ranked.withColumnRenamed("query_id", "item_id")


_TERMS_SQL = r"""unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"""

BM25_RANKING_SQL = f"""
WITH counts AS (
    SELECT doc_id, term, count(*) AS tf
    FROM (SELECT doc_id, {_TERMS_SQL} AS term FROM documents) GROUP BY ALL
), corpus AS (
    SELECT count(DISTINCT doc_id) AS n_docs, sum(tf) AS all_terms FROM counts
), weighed AS (
    SELECT doc_id, term, tf,
        10 + (90 * sum(tf) OVER (PARTITION BY doc_id) * n_docs) // all_terms AS norm,
        floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT
            AS weight
    FROM counts, corpus
), scored AS (
    SELECT item_id, doc_id,
        sum(weight * ((1000000000 * tf) // (1000 * tf + 8 * norm)))::BIGINT AS score
    FROM (SELECT DISTINCT item_id, {_TERMS_SQL} AS term FROM benchmark) JOIN weighed USING (term)
    GROUP BY ALL
)
SELECT item_id,
    row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank,
    doc_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 10
"""


def write_manifest(spark: SparkSession, data_dir: str, manifest_path: str) -> DataFrame:
    """Write the documents' Merkle manifest and return an inclusion proof for each document."""
    manifest.build_manifest(read_table(spark, data_dir, "documents")).save(
        manifest_path
    )
    return manifest.Manifest.load(spark, manifest_path).proofs()


def audit_documents(
    spark: SparkSession, data_dir: str, manifest_path: str
) -> DataFrame:
    """Check whether each document in a stored manifest is still present and unchanged."""
    stored_manifest = manifest.Manifest.load(spark, manifest_path)
    return stored_manifest.audit(read_table(spark, data_dir, "documents")).drop("proof")


def update_manifest(
    spark: SparkSession,
    data_dir: str,
    manifest_path: str,
    output_path: str,
    removed_path: str = "",
) -> DataFrame:
    """Write an incrementally updated manifest, and return the added and removed rows.

    ``data_dir`` holds only the new and changed documents. ``removed_path`` is a Parquet table
    with the ``doc_id`` of each document to delete.
    """
    removed_ids = (
        spark.read.parquet(removed_path).select("doc_id") if removed_path else None
    )
    stored_manifest = manifest.Manifest.load(spark, manifest_path)
    stored_manifest.updated(read_table(spark, data_dir, "documents"), removed_ids).save(
        output_path
    )
    return compare_manifests(spark, manifest_path, output_path)


def compare_manifests(
    spark: SparkSession, earlier_path: str, later_path: str
) -> DataFrame:
    """Return the rows added or removed between two releases, using only their stored manifests."""
    earlier, later = (
        manifest.Manifest.load(spark, path) for path in (earlier_path, later_path)
    )
    return later.changes_since(earlier)


def prove_documents(
    spark: SparkSession, manifest_path: str, doc_ids: tuple[str, ...]
) -> DataFrame:
    """Return inclusion proofs for the given documents from a stored manifest."""
    ids_df = spark.createDataFrame(
        [(int(doc_id),) for doc_id in doc_ids], "doc_id bigint"
    )
    return manifest.Manifest.load(spark, manifest_path).proofs_of(ids_df)
