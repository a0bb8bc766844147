"""Run a corpus job on a directory of tables and write its result as Parquet."""

from argparse import ArgumentParser

from ridemeter.llm import jobs
from ridemeter.session import build_session

JOBS = {
    "extract-html": jobs.page_articles,
    "check-tokens": jobs.token_round_trip,
    "dedup-embeddings": jobs.embedding_duplicates,
    "dedup-documents": jobs.simhash_duplicates,
    "dedup-passages": jobs.documents_without_repeats,
    "format-chats": jobs.chat_segments,
    "judge-quality": jobs.quality_verdicts,
    "score-toxicity": jobs.toxicity_scores,
    "scan-secrets": jobs.secret_findings,
    "pack": jobs.packed_sequences,
}


def main(argv: list[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m ridemeter.llm", description=__doc__)
    parser.add_argument("job", choices=list(JOBS))
    parser.add_argument(
        "--tables", required=True, help="a folder of tables, such as documents.parquet"
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    options = parser.parse_args(argv)
    JOBS[options.job](build_session(), options.tables).write.parquet(options.output)


if __name__ == "__main__":
    main()
