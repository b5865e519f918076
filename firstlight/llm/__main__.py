"""``python -m firstlight.llm <job> <data folder> [options]`` runs one of the corpus jobs."""

from firstlight.cli import main
from firstlight.llm import jobs

JOBS = (
    jobs.secret_spans,
    jobs.url_verdicts,
    jobs.source_mix,
    jobs.pseudonymized_documents,
    jobs.near_duplicate_groups,
    jobs.repeated_passage_removal,
    jobs.toxicity_scores,
    jobs.nearest_embeddings,
    jobs.quality_verdicts,
    jobs.token_round_trip,
)

if __name__ == "__main__":
    main(offered={job.__name__: job for job in JOBS})
