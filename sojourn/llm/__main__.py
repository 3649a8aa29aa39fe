"""CLI for corpus jobs: ``python -m sojourn.llm JOB --input FOLDER --output FOLDER``."""

import argparse
import inspect

from sojourn.llm.jobs import JOBS, cleaned_crawl
from sojourn.session import session_builder


def main(argv: list[str] | None = None) -> None:
    """Run the selected job and write its result to a new directory as Parquet."""
    parser = argparse.ArgumentParser(
        prog="sojourn.llm", description="Prepare a text corpus"
    )
    commands = parser.add_subparsers(required=True, dest="job", metavar="JOB")
    for name, job in JOBS.items():
        job_parser = commands.add_parser(name, help=inspect.getdoc(job).splitlines()[0])
        job_parser.add_argument(
            "--input", required=True, help="folder with documents.parquet"
        )
        job_parser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
    crawl_parser = commands.choices[cleaned_crawl.__name__]
    crawl_parser.add_argument(
        "--index", required=True, help="folder of the suffix arrays"
    )
    crawl_parser.add_argument(
        "--batch", required=True, type=int, help="number of the crawl, from 1"
    )
    options = vars(parser.parse_args(argv))
    name, data_dir, output_dir = (
        options.pop(key) for key in ("job", "input", "output")
    )
    spark = session_builder("sojourn-corpus").getOrCreate()
    JOBS[name](spark, data_dir, **options).write.parquet(output_dir)


if __name__ == "__main__":
    main()
