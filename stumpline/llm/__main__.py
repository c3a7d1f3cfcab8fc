"""Run a corpus operator against a data directory. See ``python -m stumpline.llm --help``."""

import argparse
from collections.abc import Sequence

from stumpline.llm import queries
from stumpline.session import build_session

JOBS = (
    queries.quality_scores,
    queries.rule_verdicts,
    queries.languages,
    queries.toxicity_scores,
    queries.similar_documents,
    queries.token_counts,
    queries.source_mix,
    queries.packed_pieces,
    queries.shard_manifest,
    queries.nearest_vectors,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its result to a new Parquet directory."""
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="python -m stumpline.llm",
        description=queries.__doc__,
        epilog="\n".join(
            f"{name:<19}{job.__doc__.splitlines()[0]}" for name, job in jobs.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="JOB", help="see below")
    parser.add_argument("--data", required=True, help="folder of the tables")
    parser.add_argument(
        "--output", required=True, help="new Parquet folder for the result"
    )
    options = parser.parse_args(argv)
    spark = build_session(f"stumpline {options.job}")
    jobs[options.job](spark, options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
