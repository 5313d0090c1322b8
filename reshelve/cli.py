"""Command-line interface: ``python -m reshelve JOB --data FOLDER --out FOLDER``."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame

from reshelve import plans, streaming
from reshelve.config import SITE, load_site_config
from reshelve.plans.cutover import POST_LOAD_STAGES, run_cutover
from reshelve.plans.migration import STAGE_NAMES, run_migration
from reshelve.session import build_session
from reshelve.storage.workspace import Workspace

# Site settings that can be overridden on the command line, mapped to their parsers.
SITE_OPTIONS = {
    "library": int,
    "barcode_prefix": str,
    "first_record_id": int,
    "run_date": date.fromisoformat,
}
# Jobs that support running a single stage, mapped to (stage names, stage runner).
STAGED_JOBS = {
    "full_migration": (STAGE_NAMES, run_migration),
    "cutover_finish": (tuple(POST_LOAD_STAGES), run_cutover),
}


def _is_job_function(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for package in (plans, streaming)
    for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    for name, function in inspect.getmembers(
        import_module(module.name), inspect.isfunction
    )
    if _is_job_function(function)
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reshelve", description="Run one migration job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(JOBS.items()):
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.add_argument(
            "--data",
            action="append",
            required=True,
            help="input folder; repeat to overlay",
        )
        command.add_argument(
            "--out", required=True, help="the output folder; give it again to resume"
        )
        command.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        parameters = inspect.signature(job).parameters
        if "site" in parameters:
            command.add_argument(
                "--site", default=SITE, metavar="FILE", help="the site's rules, in TOML"
            )
            for setting, parse in SITE_OPTIONS.items():
                command.add_argument(
                    "--" + setting.replace("_", "-"),
                    type=parse,
                    help="overrides the site file",
                )
        for site_param in sorted(parameters.keys() & {"old_site", "new_site"}):
            command.add_argument(
                "--" + site_param.replace("_", "-"), required=True, metavar="FILE"
            )
        if "handler_factory" in parameters:
            command.add_argument(
                "--handler",
                type=pkgutil.resolve_name,
                metavar="MODULE:FUNCTION",
                help="makes the checkout handler; without it, checkouts are only rehearsed",
            )
        if "every" in parameters:
            command.add_argument(
                "--every",
                metavar="INTERVAL",
                help="keep following the input, as in '1 minute'",
            )
        if name in STAGED_JOBS:
            command.add_argument(
                "--stage", choices=STAGED_JOBS[name][0], help="run this stage alone"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, publish its result as ``<job>_result`` alongside its other outputs, and print the first rows."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("reshelve").setLevel(logging.INFO)
    overrides = {
        setting: options[setting]
        for setting in SITE_OPTIONS
        if options.get(setting) is not None
    }
    site = replace(load_site_config(options.get("site", SITE)), **overrides)
    spark = build_session(options["master"])
    settings = {
        "out_dir": options["out"],
        "site": site,
        "handler_factory": options.get("handler"),
    }
    if options.get("stage"):
        _, run_stage = STAGED_JOBS[options["job"]]
        run_stage(spark, options["data"], stage=options["stage"], **settings)
        return

    job = JOBS[options["job"]]
    kwargs = {
        name: value
        for name, value in (options | settings).items()
        if name in inspect.signature(job).parameters
    }
    with Workspace(spark, options["out"]).publish(f"{options['job']}_result") as out:
        out.write("result", job(spark, options["data"], **kwargs))
    out.read("result").show()
