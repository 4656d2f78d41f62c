"""Command-line interface for the corpus jobs: `python -m tastegrid.llm --help`."""

import argparse
import inspect
from collections.abc import Sequence

from tastegrid.llm import queries
from tastegrid.session import build_session

JOBS = {
    name: job
    for name, job in inspect.getmembers(queries, inspect.isfunction)
    if job.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job on a directory of input tables and write the result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m tastegrid.llm",
        description="Apply one corpus operator to a whole table.",
        epilog="\n".join(
            f"{name:22}{inspect.getdoc(job)}" for name, job in JOBS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("data", help="the folder of input tables")
    parser.add_argument("result", help="a new folder for the result, as Parquet")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(args.master), args.data).write.parquet(args.result)


if __name__ == "__main__":
    main()
