"""CLI entry point for the training-data jobs: ``python -m starloom.llm --help``."""

from starloom.cli import main
from starloom.llm import queries

JOBS_BY_AREA = {
    "Duplicates": (
        queries.near_duplicate_groups,
        queries.near_duplicate_links,
        queries.deduplicated_lines,
        queries.changed_paragraphs,
    ),
    "Filters": (
        queries.page_languages,
        queries.benchmark_leaks,
        queries.toxicity_scores,
        queries.pseudonymized_documents,
    ),
    "Training input": (
        queries.formatted_chats,
        queries.document_token_counts,
        queries.packed_pieces,
        queries.training_sequences,
    ),
}

if __name__ == "__main__":
    main(jobs_by_area=JOBS_BY_AREA, program="starloom.llm")
