"""Command-line argument parsing and command dispatch.

Options are derived from each command's function signature, so a job cannot start without its
required arguments. The exit code is 2 for a missing or invalid option and 1 for a failed job.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from hirelake.cli import commands
from hirelake.session import build_session
from hirelake.warehouse import BRONZE_TABLES, Warehouse

log = logging.getLogger("hirelake")

_OPTIONS = {
    "history": {
        "help": "folder of delivered .csv files, or a .parquet table of deliveries"
    },
    "responses": {
        "help": "folder of saved .json responses, or a .parquet table of them"
    },
    "fetch": {"help": "request the feeds now, instead of reading saved responses"},
    "boards": {"help": "the list of boards, as a .csv file or in Parquet"},
    "rules": {"help": "the naming rules, as a .csv file or in Parquet"},
    "export": {"help": "a CSV file, or a folder of CSV files that share a header"},
    "strict": {"help": "fail on a record with too few or too many fields"},
    "date_formats": {
        "nargs": "+",
        "help": "date patterns to try first, such as d/M/yyyy",
    },
    "as_of": {"type": date.fromisoformat, "help": "the report date, by default today"},
    "test_from": {
        "type": date.fromisoformat,
        "help": "hold out the jobs opened from this day",
    },
    "output": {"help": "new folder to write to"},
    "fraction": {"type": float, "help": "share of the jobs to copy"},
    "seed": {"type": int, "help": "the same seed gives the same sample"},
    "query": {"help": "a statement, such as 'SELECT * FROM gold.roles_overview'"},
    "rows": {"type": int, "help": "how many rows to print"},
    "keep": {"type": int, "help": "how many versions of each table are still needed"},
    "table": {"choices": BRONZE_TABLES, "help": "the bronze table"},
    "version": {"type": int, "help": "the number of a version that has not expired"},
    "run_name": {
        "help": "keep results under this name, so as to start over; by default the job's"
    },
    "name": {
        "choices": commands.REPORTS,
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "job": {"choices": commands.STREAMING_JOBS, "help": "the streaming job"},
    "source": {"nargs": "+", "help": "folders in which the stream's files land"},
    "interval": {
        "help": "such as '1 minute'; without it the job stops once it has caught up"
    },
    "publish": {
        "help": "once caught up, replace the bronze table or live.<job> with the result"
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    command, warehouse_root, prefix = (
        options.pop(name) for name in ("command", "store", "prefix")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        warehouse = Warehouse(
            build_session(f"hirelake {command.__name__}"), warehouse_root, prefix
        )
        command(warehouse, **options)
        warehouse.register_tables()
    except commands.BadSettings as exc:
        parser.error(str(exc))
    except Exception:
        log.exception("%s failed", command.__name__)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "hirelake", description="Jobs on a store of job postings."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in commands.COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        _add_options(
            subparsers.add_parser(name, help=summary, description=summary), command
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    parser.set_defaults(command=command)
    parser.add_argument(
        "--store", required=True, type=_not_blank, help="folder of the warehouse"
    )
    parser.add_argument(
        "--prefix", default="", help="put before the warehouse's SQL names"
    )
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        if parameter.default is False:
            option_kwargs = {"action": "store_true"}
        elif parameter.default is parameter.empty:
            option_kwargs = {"type": _not_blank, "required": True}
        else:
            option_kwargs = {"type": _not_blank, "default": parameter.default}
        flag = f"--{parameter.name.replace('_', '-')}"
        parser.add_argument(flag, **(option_kwargs | _OPTIONS[parameter.name]))


def _not_blank(text: str) -> str:
    if not text.strip():
        raise argparse.ArgumentTypeError("must not be empty")
    return text
