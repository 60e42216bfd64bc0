"""Command-line entry point for the corpus queries: ``python -m wordwing.llm QUERY DATA_DIR``."""

from wordwing import cli
from wordwing.llm import queries

QUERIES = (
    queries.contaminated_documents,
    queries.nearest_embeddings,
    queries.near_duplicate_documents,
    queries.document_token_counts,
    queries.toxicity_scores,
    queries.document_licences,
    queries.chat_training_texts,
    queries.source_mix,
    queries.backoff_scores,
    queries.repeated_passages,
    queries.quality_scores,
    queries.quality_thresholds,
    queries.quality_rejections,
    queries.documents_for_items,
    queries.write_manifest,
    queries.audit_documents,
    queries.update_manifest,
    queries.compare_manifests,
    queries.prove_documents,
)

if __name__ == "__main__":
    cli.main(jobs=QUERIES)
