"""Read-only CLI commands. Results are printed as JSON Lines or written to a new directory."""

import inspect
import json
from argparse import Namespace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlist.cli.options import (
    STORE_OPTIONS,
    CommandRegistry,
    UsageError,
    open_existing_parquet_store,
    open_existing_store,
    folder,
    open_store,
    option,
)
from shortlist.functions.dates import as_day
from shortlist.jobs import exports
from shortlist.operators import serving
from shortlist.plans.catalog import get_named_queries, parse_parameters
from shortlist.sources.csv_files import write_csv
from shortlist.sources.inputs import Inputs
from shortlist.sources.outputs import Output
from shortlist.streaming.catalog import STREAM_JOBS

commands = CommandRegistry()

_OUTPUT_OPTIONS = [
    option(
        "--out", "a new folder for the rows; use it for large results", metavar="URI"
    ),
    option(
        "--out-format", "format of --out", choices=["csv", "parquet"], default="csv"
    ),
]
_ADVERTISER_OPTION = option("advertiser", "the advertiser's id, exactly as stored")
_TODAY_OPTION = option(
    "--today", "default: this machine's date", type=as_day, metavar="DAY"
)
_INPUT_DIR_OPTION = folder("--inputs", "folder of the input tables")


def _write_output(df: DataFrame, args: Namespace) -> None:
    if not args.out:
        json_df = df.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}))
        for (line,) in json_df.toLocalIterator():
            print(line)
    elif args.out_format == "csv":
        write_csv(df, args.out, replace=False)
    else:
        df.write.parquet(args.out)


@commands.add(
    _ADVERTISER_OPTION,
    option("model", "the model's name"),
    *STORE_OPTIONS,
    _TODAY_OPTION,
    *_OUTPUT_OPTIONS,
)
def lookup(spark: SparkSession, args: Namespace) -> None:
    """Show today's recommendations for an advertiser and model; exit with code 3 if not found."""
    today = args.today or date.today()
    stored_df = open_existing_store(spark, args).read([today])
    result_df = serving.lookup(stored_df, args.advertiser, args.model, today)
    _write_output(
        serving.found(
            result_df, f"The advertiser has no {args.model} list for {today}."
        ),
        args,
    )


@commands.add(_ADVERTISER_OPTION, *STORE_OPTIONS, _TODAY_OPTION, *_OUTPUT_OPTIONS)
def history(spark: SparkSession, args: Namespace) -> None:
    """Show an advertiser's history since seven days ago, newest first; exit with code 3 if empty."""
    stored_df = open_existing_store(spark, args).read()
    history_df = serving.get_history(
        stored_df, args.advertiser, args.today or date.today()
    )
    _write_output(serving.found(history_df, serving.NO_HISTORY), args)


@commands.add(
    _ADVERTISER_OPTION, folder("--export", "the folder that export-histories was given")
)
def exported_history(spark: SparkSession, args: Namespace) -> None:
    """Show an advertiser's history response using only an export; exit with code 3 if not found."""
    print(
        exports.read_exported_history(
            spark, f"{args.export}/histories", args.advertiser
        )
    )


@commands.add(*STORE_OPTIONS, *_OUTPUT_OPTIONS)
def stats(spark: SparkSession, args: Namespace) -> None:
    """Show the advertiser count and model agreement per advertiser."""
    _write_output(serving.stats(open_existing_store(spark, args).read()), args)


@commands.add(
    option(
        "name",
        "see the command queries",
        choices=list(get_named_queries()),
        metavar="NAME",
    ),
    _INPUT_DIR_OPTION,
    option(
        "--set",
        "a parameter, such as today=2025-03-01 or span=2025-02-01..2025-02-28",
        action="append",
        default=[],
        metavar="NAME=VALUE",
    ),
    *_OUTPUT_OPTIONS,
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named report, or dry-run a job, against a data directory."""
    query_fn = get_named_queries()[args.name]
    try:
        parameters = parse_parameters(
            query_fn, dict(assignment.split("=", 1) for assignment in args.set)
        )
    except ValueError as error:
        raise UsageError(f"--set: {error}") from error
    _write_output(query_fn(spark, args.inputs, **parameters), args)


@commands.add()
def queries(spark: SparkSession, args: Namespace) -> None:
    """List the named queries and their descriptions."""
    for name, query_fn in get_named_queries().items():
        print(f"{name}: {inspect.getdoc(query_fn).splitlines()[0]}")


@commands.add(
    option("job", "the streaming job", choices=list(STREAM_JOBS)),
    _INPUT_DIR_OPTION,
    folder("--state", "folder of the job's checkpoint and tables"),
    *_OUTPUT_OPTIONS,
)
def stream_result(spark: SparkSession, args: Namespace) -> None:
    """Show a streaming job's current result. Safe to use while the job is running."""
    job = STREAM_JOBS[args.job].over(Inputs(spark, args.inputs), args.state)
    if not job.has_started():
        raise UsageError(f"no job has run in {args.state}")
    _write_output(job.result(), args)


@commands.add(
    folder("--store", "folder of the store, or of another table that a job rewrites")
)
def superseded(spark: SparkSession, args: Namespace) -> None:
    """List the directories a Parquet table no longer references, for storage cleanup."""
    for path in open_existing_parquet_store(
        spark, args.store
    ).table.superseded_folders():
        print(path)


@commands.add(folder("--output", "folder of an export, a hand-off or a report"))
def editions(spark: SparkSession, args: Namespace) -> None:
    """Show an output's current version directory and the superseded ones that can be deleted."""
    output = Output(spark, args.output)
    if output.size() is None:
        raise UsageError(f"no job has written to {args.output}")
    print(
        json.dumps(
            {"current": output.current(), "superseded": output.superseded_folders()}
        )
    )
