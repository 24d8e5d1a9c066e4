"""Command-line interface: ``python -m claimwright JOB DATA_DIR [options]``."""

import argparse
import inspect
from collections.abc import Sequence

from claimwright.levels import Levels
from claimwright.operators.discovery import discover_levels
from claimwright.plans import JOBS
from claimwright.plans.catalog import Job
from claimwright.session import build_session
from claimwright.sources.tables import MultilineFolder, read_tables

PREVIEW_ROWS = 100


def _add_job_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    _, *params = inspect.signature(job).parameters.values()
    for param in params:
        flag = f"--{param.name.replace('_', '-')}"
        if param.default is param.empty:
            subparser.add_argument(param.name)
        elif isinstance(param.default, Levels):
            for name, default in vars(param.default).items():
                subparser.add_argument(
                    f"--{name}",
                    nargs="+",
                    default=default,
                    help=f"the {name} that get a feature",
                )
            subparser.add_argument(
                "--discover-levels",
                action="store_true",
                help="take both lists from the data",
            )
        elif isinstance(param.default, bool):
            subparser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=param.default
            )
        elif isinstance(param.default, tuple):
            subparser.add_argument(
                flag, nargs="+", type=type(param.default[0]), default=param.default
            )
        elif param.name == "out_dir":
            subparser.add_argument(
                flag, required=True, help="the folder that the job writes to"
            )
        elif param.default is None:
            subparser.add_argument(flag)
        else:
            subparser.add_argument(
                flag,
                type=type(param.default),
                default=param.default,
                help="default: %(default)s",
            )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its arguments from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="claimwright", description="Run one claims-analytics job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(JOBS.items()):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _add_job_options(subparser, job)
        if "data_dir" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--quoted-line-breaks",
                action="store_true",
                help="CSV values may span lines",
            )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="store the result as a new Parquet table, not on screen",
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets one"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, then show its result or save it as Parquet."""
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    output_path = options.pop("save")
    master = options.pop("master")
    spark_conf = dict(setting.split("=", 1) for setting in options.pop("conf"))
    spark = build_session(master, spark_conf)
    input_dir = options.get("data_dir", options.get("csv_dir"))
    if options["quoted_line_breaks"]:
        input_dir = MultilineFolder(input_dir)
    if "data_dir" in options:
        options["data_dir"] = input_dir
        del options["quoted_line_breaks"]
    if "plans" in options:
        options["levels"] = Levels(options.pop("plans"), options.pop("categories"))
    if options.pop("discover_levels", False):
        options["levels"] = discover_levels(
            *read_tables(spark, input_dir, "members", "claims")
        )
    result_df = job(spark, **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(PREVIEW_ROWS, truncate=False)
