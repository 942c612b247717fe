"""Run a text operator on the documents, pages or conversations in a directory."""

import argparse

from matchlake.cli import run_job
from matchlake.llm import queries

JOBS = (
    queries.quality_report,
    queries.exact_copy_report,
    queries.near_copy_report,
    queries.repeated_word_report,
    queries.repeated_byte_report,
    queries.secret_report,
    queries.language_model_scores,
    queries.token_round_trip,
    queries.packed_pieces,
    queries.url_verdicts,
    queries.shard_report,
    queries.spelling_groups,
    queries.conversation_prefixes,
)

if __name__ == "__main__":
    parser = argparse.ArgumentParser(prog="matchlake.llm", description=__doc__)
    run_job(parser, {job.__name__: job for job in JOBS}, None)
