"""Command-line interface for running the monthly pipeline on raw files, or any job on a directory of tables."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from firmatlas import plans
from firmatlas.extracts.monthly import (
    OUTPUTS,
    REQUIRED_INPUTS,
    MonthlyInputs,
    run_month,
)
from firmatlas.ingest.listing import list_landed_archives
from firmatlas.ingest.store import LATEST
from firmatlas.reporting import log
from firmatlas.session import build_session
from firmatlas.sources.csv_files import read_municipality_file
from firmatlas.sources.id_lists import read_id_list
from firmatlas.sources.outputs import write_output
from firmatlas.sources.point_files import PointFiles
from firmatlas.sources.tables import TABLE_SCHEMAS, read_table

PREVIEW_ROWS = 20

# Maps each monthly input to the CLI option that supplies it. The points directory is omitted as it has a default.
_INPUT_OPTIONS = {
    "requests": "municipalities",
    "id_list": "id_list",
    "municipality_map": "municipality_file",
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the modules in :mod:`firmatlas.plans`, keyed by name."""
    module_names = (
        f"{plans.__name__}.{info.name}"
        for info in pkgutil.iter_modules(plans.__path__)
        if not info.ispkg
    )
    return {
        name: job
        for module in map(importlib.import_module, module_names)
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given by ``argv``, which defaults to the process's command-line arguments."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    if args.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name:32} {inspect.getdoc(job)}")
    elif args.command == "run":
        _run_job(build_session(), args).show(PREVIEW_ROWS)
    else:
        _validate_required_options(parser, args)
        inputs = _load_monthly_inputs(build_session(), args)
        summary = run_month(inputs, args.base_dir, args.outputs, args.month)
        summary.orderBy("output_kind", "output_name").show(
            summary.count(), truncate=False
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="firmatlas", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    monthly = subparsers.add_parser(
        "monthly", help="convert a month's archives and write its extracts"
    )
    monthly.add_argument(
        "--archives-dir",
        required=True,
        help="folder with a YYYY-MM subfolder of ZIP files per month",
    )
    monthly.add_argument(
        "--base-dir",
        required=True,
        help="folder for the converted registry and the extracts",
    )
    monthly.add_argument("--outputs", required=True, nargs="+", choices=OUTPUTS)
    monthly.add_argument(
        "--month", default=LATEST, help="YYYY-MM (default: the latest that has landed)"
    )
    monthly.add_argument(
        "--municipalities", nargs="+", type=int, metavar="IBGE", help="codes to extract"
    )
    monthly.add_argument(
        "--state",
        help="state whose points those municipalities use (default: their own)",
    )
    monthly.add_argument(
        "--id-list",
        help="workbook, CSV file or Parquet table with tax IDs in its first column",
    )
    monthly.add_argument(
        "--municipality-file", help="CSV file of SIAFI code, IBGE code, name and state"
    )
    monthly.add_argument(
        "--points-dir", help="folder of coord_<UF>.parquet files (default: --base-dir)"
    )
    monthly.add_argument(
        "--geocoder-log", help="Parquet log of geocoder replies; turns the fallback on"
    )

    run = subparsers.add_parser("run", help="run one job over a folder of tables")
    run.add_argument(
        "job",
        choices=list(discover_jobs()),
        metavar="JOB",
        help="a name listed by the jobs command",
    )
    run.add_argument(
        "--data-dir", required=True, help="folder of <table>.parquet files"
    )
    run.add_argument(
        "--output-dir",
        required=True,
        help="folder in which the job gets a subfolder of its own",
    )

    subparsers.add_parser("jobs", help="list the jobs")
    return parser


def _validate_required_options(
    parser: argparse.ArgumentParser, args: argparse.Namespace
) -> None:
    for output in args.outputs:
        for input_name, option in _INPUT_OPTIONS.items():
            if input_name in REQUIRED_INPUTS[output] and not getattr(args, option):
                parser.error(f"output {output} needs --{option.replace('_', '-')}")


def _load_monthly_inputs(
    spark: SparkSession, args: argparse.Namespace
) -> MonthlyInputs:
    """Load only the inputs required by the selected outputs."""
    readers = {
        "requests": lambda: spark.createDataFrame(
            [(code, args.state) for code in args.municipalities],
            TABLE_SCHEMAS["municipality_requests"],
        ),
        "id_list": lambda: read_id_list(spark, args.id_list),
        "points": lambda: PointFiles(spark, args.points_dir or args.base_dir),
        "municipality_map": lambda: read_municipality_file(
            spark, args.municipality_file
        ),
    }
    required_inputs = {
        name for output in args.outputs for name in REQUIRED_INPUTS[output]
    }
    inputs = {name: readers[name]() for name in required_inputs}
    if args.geocoder_log:
        inputs["geocoder_responses"] = read_table(
            spark, args.geocoder_log, TABLE_SCHEMAS["geocoder_responses"]
        )
    return MonthlyInputs(list_landed_archives(spark, args.archives_dir), **inputs)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the selected job and write its result, unless it takes ``output_dir`` and writes its own outputs."""
    job = discover_jobs()[args.job]
    job_output_dir = f"{args.output_dir}/{args.job}"
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, args.data_dir, job_output_dir)
    return write_output(job(spark, args.data_dir), job_output_dir, "result")
