"""CLI entry point for running a single corpus job."""

import argparse
from collections.abc import Sequence

from tracelake.llm import jobs
from tracelake.session import build_session

JOBS = (
    jobs.personal_data,
    jobs.quality_rules,
    jobs.simhash_components,
    jobs.quality_scores,
    jobs.toxicity_scores,
    jobs.repeated_passages,
    jobs.benchmark_overlap,
    jobs.shuffled_shards,
    jobs.license_notices,
    jobs.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job on all documents in a corpus and show its result, or write it to a new directory."""
    parser = argparse.ArgumentParser(
        prog="python -m tracelake.llm", description=main.__doc__
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(job.__name__, help=job.__doc__)
        subparser.add_argument(
            "--data", required=True, help="folder that holds the corpus's tables"
        )
        subparser.add_argument(
            "--output",
            help="new folder for the result; without it, some rows are shown",
        )
        subparser.set_defaults(job=job)
    arguments = parser.parse_args(argv)
    result = arguments.job(build_session(), arguments.data)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
