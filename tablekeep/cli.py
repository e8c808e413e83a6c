"""Run any job from the command line. A job's parameters become its options."""

import inspect
import json
import logging
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from datetime import date, datetime

from tablekeep.jobs import Jobs, all_jobs
from tablekeep.session import start_session

MAX_DISPLAY_ROWS = 50


def _get_option_parser(parameter: inspect.Parameter) -> Callable[[str], object]:
    """Return the parser for an option: strings as is, dates and timestamps as ISO 8601, everything else as JSON."""
    param_type = parameter.annotation
    if param_type in (str, str | None):
        return str
    if isinstance(parameter.default, date):
        return datetime.fromisoformat
    if is_dataclass(param_type):
        return lambda text: param_type(**json.loads(text))
    return json.loads


def _get_option_default(parameter: inspect.Parameter) -> object:
    """Return an option's default. Run times default to now, or None if optional, so the job can infer one and resume."""
    if not parameter.name.endswith("run_time"):
        return parameter.default
    return None if parameter.annotation == datetime | None else datetime.now()


def build_parser(jobs: Jobs | None = None) -> ArgumentParser:
    parser = ArgumentParser(prog="tablekeep", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in (jobs or all_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "input_dir", help="a folder of input tables, or another job's output folder"
        )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the returned rows to a new Parquet folder",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            option = f"--{parameter.name.replace('_', '-')}"
            default = _get_option_default(parameter)
            if parameter.annotation is bool:
                subparser.add_argument(option, action="store_true")
            else:
                required = parameter.name == "output_dir"
                help_text = (
                    "where the changed tables are kept"
                    if required
                    else f"default: {default}"
                )
                subparser.add_argument(
                    option,
                    type=_get_option_parser(parameter),
                    default=default,
                    required=required,
                    help=help_text,
                )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    args = vars(build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tablekeep").setLevel(logging.INFO)
    job, save_path = args.pop("job"), args.pop("save")
    result_df = job(start_session(), **args)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(MAX_DISPLAY_ROWS, truncate=False)
