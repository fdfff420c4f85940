"""Command-line interface. See `python -m coilwatch --help`."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from coilwatch import plans, streaming
from coilwatch.errors import InputError
from coilwatch.models.datasets import DatasetSettings
from coilwatch.operators.described import Descriptor
from coilwatch.plans import (
    captures,
    custom,
    datasets,
    fault_models,
    gas,
    maintenance_models,
    telemetry,
)
from coilwatch.session import build_session
from coilwatch.sources.tables import read_files, require_sources
from coilwatch.storage import filesystem
from coilwatch.storage.store import Store


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find public functions in `plans` and `streaming` that require only `spark` and `data_dir`, excluding readers."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                required = [
                    p.name
                    for p in inspect.signature(function).parameters.values()
                    if p.default is p.empty
                ]
                if required == ["spark", "data_dir"] and not name.startswith(
                    ("_", "read_")
                ):
                    jobs[name] = function
    return dict(sorted(jobs.items()))


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    options = _build_parser().parse_args(argv)
    if options.command == "jobs":
        for name, job in find_jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("coilwatch").setLevel(logging.INFO)
    try:
        options.action(spark or build_session(options.master), options)
    except InputError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _inventory(spark: SparkSession, options: argparse.Namespace) -> None:
    """Summarize the capture and telemetry sources, or only validate that both exist."""
    if options.validate_only:
        require_sources(spark, options.data_dir, *captures.RAW_SOURCES)
        print("Both sources are present.")
    else:
        captures.source_inventory(spark, options.data_dir).show(vertical=True)


def _ingest_gas(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest lab files from a drop folder into one canonical CSV table."""
    gas.ingest_lab_folder(spark, options.raw_folder, options.output, options.lenient)


def _build_datasets(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build and store the fault dataset, the maintenance dataset or both."""
    settings = DatasetSettings(fit_on=options.fit_on)
    sizes_df = datasets.unified_datasets_build(
        spark, options.data_dir, options.output, options.mode, options.quick, settings
    )
    sizes_df.show()


def _build_balanced(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build and store a fault dataset from a class-balanced sample of the capture files."""
    settings = DatasetSettings(fit_on=options.fit_on)
    datasets.balanced_fault_dataset_build(
        spark,
        options.data_dir,
        options.output,
        options.per_class,
        options.quick,
        settings,
    )
    _print_document(spark, options, "manifest")


def _train_fault(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train, evaluate and save the fault classifiers on a stored fault dataset."""
    fault_models.train_fault_models(
        spark, options.dataset_dir, options.output, options.tune
    )
    _print_document(spark, options, "summary")


def _train_maintenance(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train, evaluate and save the maintenance models on a stored maintenance dataset."""
    maintenance_models.train_maintenance_models(
        spark, options.dataset_dir, options.output, options.tune
    )
    _print_document(spark, options, "summary")


def _check_fault(spark: SparkSession, options: argparse.Namespace) -> None:
    """Check whether a stored fault dataset is ready for training, and fail if it is not."""
    report_df = fault_models.check_fault_dataset(
        spark, options.dataset_dir, options.output
    )
    report_df.show()
    if not report_df.first().ready:
        raise InputError(f"{options.dataset_dir} is not ready for training")


def _score_telemetry(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compute risk scores for the raw telemetry exports in a data folder using saved maintenance models."""
    files_df = read_files(spark, options.data_dir, "telemetry_files")
    maintenance_models.score_telemetry_exports(
        files_df, options.models_dir, options.output
    )
    Store(spark, options.output).read_table("risk_distribution").show()


def _merge_telemetry(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge a batch of readings into the operational feature store, updating features affected by late data."""
    print(
        f"{telemetry.merge_delivery(spark, options.data_dir, options.output)} new readings"
    )


def _process_dataset(spark: SparkSession, options: argparse.Namespace) -> None:
    """Validate one dataset against a JSON descriptor, and store its declared features and targets as `result`."""
    result_df = custom.process_dataset(
        spark, options.path, _load_descriptor(spark, options), options.output
    )
    Store(spark, options.output).write_table("result", result_df)
    _print_document(spark, options, "validation")


def _assemble_dataset(spark: SparkSession, options: argparse.Namespace) -> None:
    """Assemble a folder of one dataset's exports into a validated and scaled table using a JSON descriptor."""
    custom.assemble_folder(
        spark, options.folder, _load_descriptor(spark, options), options.output
    )
    Store(spark, options.output).read_table("files").groupBy("status").count().show()


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run any job by name. Its result is stored as the table `result` in the output folder."""
    job = find_jobs()[options.job]
    settings = dict(options.set)
    parameters = inspect.signature(job).parameters
    if unknown_settings := settings.keys() - parameters.keys():
        raise InputError(
            f"{options.job} has no setting {', '.join(sorted(unknown_settings))}"
        )
    if "output" in parameters:
        settings["output"] = options.output
    Store(spark, options.output).write_table(
        "result", job(spark, options.data_dir, **settings)
    ).show()


def _load_descriptor(spark: SparkSession, options: argparse.Namespace) -> Descriptor:
    return Descriptor(**json.loads(filesystem.read_text(spark, options.descriptor)))


def _print_document(
    spark: SparkSession, options: argparse.Namespace, name: str
) -> None:
    print(json.dumps(Store(spark, options.output).read_document(name), indent=2))


def _setting(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="coilwatch", description="Power transformer diagnostics on Apache Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default the one that Spark is configured with",
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="List the jobs that `run` knows.")

    def add_command(
        name: str, action: Callable, *path_args: str, has_output: bool = True
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        if has_output:
            subparser.add_argument(
                "--output", required=True, help="the folder to write into"
            )
        return subparser

    add_command("inventory", _inventory, "data_dir", has_output=False).add_argument(
        "--validate-only", action="store_true"
    )
    ingest_parser = add_command("ingest-gas", _ingest_gas, "raw_folder")
    ingest_parser.add_argument(
        "--lenient",
        action="store_true",
        help="match headers of any style, case and padding",
    )

    unified_parser = add_command("build-datasets", _build_datasets, "data_dir")
    unified_parser.add_argument("--mode", choices=datasets.MODES, default="both")
    balanced_parser = add_command("build-balanced", _build_balanced, "data_dir")
    balanced_parser.add_argument(
        "--per-class", type=int, default=datasets.BALANCED_FILES_PER_CLASS
    )
    for build_parser in (unified_parser, balanced_parser):
        build_parser.add_argument(
            "--quick",
            action="store_true",
            help="10 captures per class and 500 readings per series",
        )
        build_parser.add_argument(
            "--fit-on",
            choices=("all", "train"),
            default="all",
            help="rows to fit preprocessing on",
        )

    for name, action in (
        ("train-fault", _train_fault),
        ("train-maintenance", _train_maintenance),
    ):
        add_command(name, action, "dataset_dir").add_argument(
            "--tune", action="store_true", help="search settings first"
        )

    add_command("check-fault", _check_fault, "dataset_dir")
    add_command("score-telemetry", _score_telemetry, "data_dir", "models_dir")
    add_command("merge-telemetry", _merge_telemetry, "data_dir")
    add_command("process-dataset", _process_dataset, "path", "descriptor")
    add_command("assemble-dataset", _assemble_dataset, "folder", "descriptor")

    run_parser = add_command("run", _run)
    run_parser.add_argument("job", choices=find_jobs(), metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--set",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="JSON or text",
    )
    return parser
