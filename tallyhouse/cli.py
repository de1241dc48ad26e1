"""Command-line interface to list jobs, or run one and print or save its result."""

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence

from tallyhouse.catalog import JOBS, Job
from tallyhouse.session import build_session


def _parse_option_value(text: str) -> object:
    """Parse an option value as JSON (e.g. 5, null, ["a", "b"]), falling back to the raw string."""
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def _add_job_subparser(subparsers: argparse.Action, name: str, job: Job) -> None:
    doc = inspect.getdoc(job)
    summary = " ".join(doc.partition("\n\n")[0].split())
    subparser = subparsers.add_parser(
        name, help=summary.replace("%", "%%"), description=doc
    )
    subparser.add_argument("data_dir", help="a folder of input tables, or a warehouse")
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        subparser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=(
                str
                if parameter.annotation in (str, str | None)
                else _parse_option_value
            ),
            default=argparse.SUPPRESS,
            help=f"default: {json.dumps(parameter.default, ensure_ascii=False)}".replace(
                "%", "%%"
            ),
        )
    subparser.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )
    subparser.add_argument(
        "--show", metavar="ROWS", type=int, default=20, help="rows to print"
    )


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job argument."""
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Run a report, load or audit."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        _add_job_subparser(subparsers, name, job)
    return parser


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run the job specified on the command line."""
    args = vars(build_parser(jobs).parse_args(argv))
    job = jobs[args.pop("job")]
    output_path = args.pop("save")
    num_rows = args.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    result = job(build_session(), **args)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=False)
