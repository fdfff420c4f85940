"""Command-line interface for the corpus jobs: `python -m coilwatch.llm --help`."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from coilwatch.errors import InputError
from coilwatch.llm import jobs
from coilwatch.session import build_session
from coilwatch.storage.store import Store


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    functions = inspect.getmembers(jobs, inspect.isfunction)
    return {
        name: job
        for name, job in functions
        if job.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run a job on a corpus directory and write the result to the output directory as a table named after the job."""
    options = vars(_build_parser().parse_args(arguments))
    master, job_name, output_dir = (
        options.pop(key) for key in ("master", "job", "output")
    )
    spark = spark or build_session(master)
    try:
        Store(spark, output_dir).write_table(
            job_name, find_jobs()[job_name](spark, **options)
        ).show()
    except InputError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="coilwatch.llm", description=main.__doc__)
    parser.add_argument(
        "--master",
        help="Spark master; by default the one that Spark is configured with",
    )
    commands = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in find_jobs().items():
        docstring = inspect.getdoc(job)
        command = commands.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        command.add_argument("data_dir")
        command.add_argument("--output", required=True, help="the folder to write into")
        if "tokenizer" in inspect.signature(job).parameters:
            command.add_argument(
                "--tokenizer",
                help="a vocabulary file; by default the one in TOKENIZER_DIR",
            )
        if "archive_dir" in inspect.signature(job).parameters:
            command.add_argument(
                "--archive-dir",
                help="where to keep the archives; by default they are not kept",
            )
    return parser
