"""CLI for the corpus jobs: ``python -m settlebook.llm <job> <input folder> [options]``."""

from settlebook.cli import main
from settlebook.llm import queries

JOBS = {
    job.__name__: job
    for job in (
        queries.page_texts,
        queries.text_languages,
        queries.personal_data,
        queries.quality_verdicts,
        queries.duplicate_groups,
        queries.source_mix,
        queries.packed_sequences,
        queries.document_shards,
        queries.nearest_neighbours,
        queries.formatted_chats,
    )
}

if __name__ == "__main__":
    main(queries=JOBS)
