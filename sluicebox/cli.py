"""Command-line interface for running jobs: ``python -m sluicebox JOB --data-dir FOLDER``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from datetime import date

from sluicebox.jobs import Job, discover_jobs, get_job_summary
from sluicebox.landing import land_files, land_pages
from sluicebox.plans.files.dumps import publish_dump_files
from sluicebox.session import build_session
from sluicebox.sinks.output import Output

PREVIEW_ROWS = 20


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run a job and write its result to the output directory, or preview it if none is given.

    Jobs that write tables require an output directory, so the tables are not cleaned up with the
    intermediate results. If provided, ``jobs`` replaces the built-in jobs.

    A job that continues after an endpoint, day or tenant fails still exits with status 1, so that
    schedulers detect the partial failure.
    """
    file_jobs = {
        step.__name__: step for step in (land_pages, land_files, publish_dump_files)
    }
    available_jobs = jobs or file_jobs | dict(sorted(discover_jobs().items()))
    options = vars(_build_parser(available_jobs).parse_args(argv))
    job = options.pop("job")
    output_dir = options.pop("output_dir")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("sluicebox").setLevel(logging.INFO)

    spark = build_session(f"sluicebox {job.__name__}")
    output = Output.open(spark, output_dir)
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = output.root
    result_df = job(spark, **options)
    if output_dir:
        output.table(result_df, f"{job.__name__}_result")
    else:
        result_df.show(PREVIEW_ROWS)
    if failures := output.failures():
        raise SystemExit(f"{job.__name__} failed in part: {failures}")


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(prog="sluicebox", description="Run one job.")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        subparser = subparsers.add_parser(
            name,
            help=get_job_summary(job).replace("%", "%%"),
            description=inspect.getdoc(job),
        )
        subparser.set_defaults(job=job)
        parameters = inspect.signature(job).parameters
        if "data_dir" in parameters:
            subparser.add_argument(
                "--data-dir", required=True, help="folder of the landed tables"
            )
        writes_tables = "output_dir" in parameters
        subparser.add_argument(
            "--output-dir", required=writes_tables, help="folder for tables and reports"
        )
        for parameter in parameters.values():
            if parameter.name not in ("spark", "data_dir", "output_dir"):
                flag = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(flag, **_argparse_kwargs(parameter.default))
    return parser


def _argparse_kwargs(default: object) -> dict[str, object]:
    """Infer ``add_argument`` keyword arguments from the type of a parameter's default value."""
    if default is inspect.Parameter.empty:
        return {"required": True}
    kwargs = {"default": default, "help": "default: %(default)s"}
    if isinstance(default, tuple):
        return kwargs | {"nargs": "+"}
    if isinstance(default, Mapping):
        return kwargs | {"type": json.loads, "metavar": "JSON"}
    return kwargs | {
        "type": date.fromisoformat if isinstance(default, date) else type(default)
    }
