"""Run a job or query. Paths are Hadoop URIs, such as s3a:// or hdfs://."""

import inspect
import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shortlist.cli import jobs, queries
from shortlist.cli.options import UsageError
from shortlist.jobs.daily import UnfinishedTaskError
from shortlist.operators.serving import NotFoundError
from shortlist.session import build_session
from shortlist.sources.commits import ConcurrentWriteError
from shortlist.sources.inputs import MissingTableError
from shortlist.sources.store import RejectedRowsError

log = logging.getLogger(__name__)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="shortlist", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in (jobs.commands.options | queries.commands.options).items():
        name = handler.__name__.replace("_", "-")
        description = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(action=handler)
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit code is 1 on failure, 2 on a usage error and 3 if nothing is found."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("shortlist").setLevel(logging.INFO)
    try:
        args.action(
            SparkSession.getActiveSession() or build_session(local_cores=args.local),
            args,
        )
    except (FileExistsError, MissingTableError, UsageError) as error:
        parser.error(str(error))
    except (ConcurrentWriteError, RejectedRowsError, UnfinishedTaskError) as error:
        log.error("%s", error)
        return 1
    except NotFoundError as error:
        log.warning("%s", error)
        return 3
    return 0
