"""Command-line interface: run a job on a data directory, or validate one site's CSV files."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tidecheck.jobs import JOBS
from tidecheck.layout import HABITATS
from tidecheck.plans.control.folders import control_site
from tidecheck.plans.validation.rulebook import DEFAULT_ID_PREFIX, logsheet_rules
from tidecheck.plans.validation.stage import Standards
from tidecheck.session import build_session
from tidecheck.sources.authority_client import HttpClient
from tidecheck.sources.editions import get_current_edition, publish

# Job parameters exposed as CLI options, mapped to their types.
_JOB_OPTIONS = {
    "cutoff": str,
    "connections": int,
    "files_per_batch": int,
    "seed": int,
    "size": int,
}
_ID_PREFIX_OPTION = {"default": DEFAULT_ID_PREFIX, "help": "how sample ids begin"}


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tidecheck", description="Quality control of logsheets."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    site_parser = subparsers.add_parser("site", help=_get_doc_summary(control_site))
    site_parser.add_argument(
        "--raw", required=True, help="the folder of {habitat}_{tab}.csv files"
    )
    site_parser.add_argument(
        "--catalog", required=True, help="the schema catalog, as a CSV file"
    )
    site_parser.add_argument(
        "--threshold", required=True, help="the first day not to check, YYYY-MM-DD"
    )
    site_parser.add_argument("--habitat", required=True, nargs="+", choices=HABITATS)
    site_parser.add_argument(
        "--output", required=True, help="the folder that receives the results"
    )
    site_parser.add_argument("--id-prefix", **_ID_PREFIX_OPTION)
    site_parser.add_argument(
        "--fetch", action="store_true", help="send new ids to the public authorities"
    )

    for name, job in JOBS.items():
        summary = _get_doc_summary(job)
        job_parser = subparsers.add_parser(
            name, help=summary.replace("%", "%%"), description=summary
        )
        job_parser.add_argument(
            "--data", required=True, help="the folder of input tables"
        )
        job_parser.add_argument(
            "--output", required=True, help="the folder that receives the results"
        )
        for option, parameter in inspect.signature(job).parameters.items():
            if option in ("standards", "id_prefix"):
                job_parser.add_argument("--id-prefix", **_ID_PREFIX_OPTION)
            elif option in _JOB_OPTIONS:
                flag = "--" + option.replace("_", "-")
                option_type = _JOB_OPTIONS[option]
                default = parameter.default
                job_parser.add_argument(
                    flag, type=option_type, default=default, help=f"default: {default}"
                )
    return parser


def _run_site(spark: SparkSession, given: argparse.Namespace) -> str:
    client = HttpClient() if given.fetch else None
    rules = logsheet_rules(given.id_prefix)
    report_df = control_site(
        spark,
        given.raw,
        given.catalog,
        given.threshold,
        given.habitat,
        given.output,
        client,
        rules,
    )
    edition = get_current_edition(spark, given.output, "control_site")
    return f"{report_df.count()} findings need a person; see {edition.folder.path}"


def _run_job(spark: SparkSession, given: argparse.Namespace) -> str:
    job = JOBS[given.command]
    options = {
        name: value for name, value in vars(given).items() if name in _JOB_OPTIONS
    }
    parameters = inspect.signature(job).parameters
    if "output_dir" in parameters:
        options["output_dir"] = given.output
    if "id_prefix" in parameters:
        options["id_prefix"] = given.id_prefix
    if "standards" in parameters:
        rules = logsheet_rules(given.id_prefix)
        options["standards"] = Standards.read(spark, given.data, given.output, rules)
    result_df = job(spark, given.data, **options)
    with publish(spark, given.output, f"results/{given.command}") as edition:
        row_count = edition.write("rows", result_df).count()
    return f"{row_count} rows in {edition.path('rows')}"


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the requested command and print its output location."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tidecheck").setLevel(logging.INFO)
    handler = _run_site if args.command == "site" else _run_job
    try:
        print(handler(spark or build_session(), args))
    except ValueError as error:
        parser.exit(1, f"tidecheck: {error}\n")
