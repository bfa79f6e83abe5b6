"""CLI entry point: run one corpus job on a data directory, and show or write its result."""

import argparse
import inspect
from collections.abc import Sequence

from tillsight.llm import queries
from tillsight.plans.catalog import writes_outputs
from tillsight.session import get_session
from tillsight.sources.tables import replace_table


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="tillsight.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in queries.JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).replace("%", "%%")
        )
        subparser.add_argument(
            "--data",
            required=True,
            help="folder of the input tables, or catalog:<database>",
        )
        subparser.add_argument(
            "--output",
            help="folder for the result; without it, the first rows are shown",
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)

    job_dirs = [args.data, args.output] if writes_outputs(args.job) else [args.data]
    result_df = args.job(get_session(), *job_dirs)
    if args.output is None:
        result_df.show()
    else:
        replace_table(result_df, args.output, args.job.__name__)


if __name__ == "__main__":
    main()
