"""Run one corpus job by its name, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from tillhouse.llm import queries
from tillhouse.session import build_session

JOBS = (
    queries.quality_rules,
    queries.quality_classifier,
    queries.toxicity_scores,
    queries.simhash_near_dedup,
    queries.suffix_array_dedup,
    queries.substring_dedup,
    queries.benchmark_decontamination,
    queries.source_mixing,
    queries.token_counts,
    queries.chat_formatting,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    parser = argparse.ArgumentParser("python -m tillhouse.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--corpus-dir", required=True, help="folder of the corpus's tables"
        )
        subparser.add_argument(
            "--output-dir", required=True, help="new folder for the result"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.corpus_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
