"""Command-line entry point for the corpus jobs."""

from coaudience import cli
from coaudience.llm import queries

JOBS = {
    job.__name__: job
    for job in (
        queries.document_languages,
        queries.quality_verdicts,
        queries.language_model_scores,
        queries.near_duplicate_documents,
        queries.near_duplicate_embeddings,
        queries.repeated_passages,
        queries.personal_data,
        queries.source_mix,
        queries.packed_sequences,
        queries.token_file_counts,
    )
}

if __name__ == "__main__":
    cli.main(jobs=JOBS)
