"""Run a built-in corpus job on a data directory and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from blotter.llm.queries import JOBS
from blotter.session import start_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line. Fail if the target already exists."""
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="python -m blotter.llm",
        description=__doc__,
        epilog="jobs:"
        + "".join(f"\n  {name:20}{job.__doc__}" for name, job in jobs.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the jobs below"
    )
    parser.add_argument(
        "--data", required=True, help="the folder that holds the input tables"
    )
    parser.add_argument("--target", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = start_session(f"blotter-{args.job}")
    jobs[args.job](spark, args.data).write.parquet(args.target)


if __name__ == "__main__":
    main()
