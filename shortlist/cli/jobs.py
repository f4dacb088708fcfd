"""CLI commands that write persistent output."""

import logging
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlist.cli.options import (
    INPUT_OPTIONS,
    TOP_K_OPTION,
    STORE_OPTIONS,
    CommandRegistry,
    UsageError,
    get_date_range,
    date_option,
    open_existing_parquet_store,
    open_existing_store,
    folder,
    open_inputs,
    open_store,
    option,
    positive,
)
from shortlist.functions.dates import SERVING_DELAY_DAYS
from shortlist.jobs import backfill, exports
from shortlist.jobs.daily import TASKS, DailyRun, run_single_pass
from shortlist.jobs.fitting import MODELS, fit_and_save
from shortlist.jobs.generate import write_inputs
from shortlist.jobs.ingest import run_from_warehouse
from shortlist.jobs.publish import (
    publish_result_files,
    publish_to_database,
    publish_to_store,
)
from shortlist.jobs.repair import open_quarantine, repair_store
from shortlist.jobs.retention import archive_old_dates
from shortlist.jobs.totals import ProductTotals, run_from_totals
from shortlist.schemas import LOGS
from shortlist.sources.database import SqlDatabase
from shortlist.sources.files import Folder
from shortlist.sources.inputs import Inputs, read_landing_folder
from shortlist.sources.store import RecommendationStore, RejectedRowsError
from shortlist.sources.synthetic import SyntheticLogs
from shortlist.streaming.catalog import STREAM_JOBS
from shortlist.streaming.job import StreamJob
from shortlist.streaming.logs import FileIngest

log = logging.getLogger(__name__)
commands = CommandRegistry()

_RANKING_OPTIONS = [*INPUT_OPTIONS, *STORE_OPTIONS, TOP_K_OPTION]
_LOGICAL_DATE_OPTION = date_option(
    "--date", "the logical date; lists are stored under the day after it"
)
_INGEST_OPTIONS = [
    folder("--landing", "folder with <dataset>/*.csv"),
    folder("--warehouse", "folder of the typed logs and the quarantine"),
]
_TRIGGER_INTERVAL_OPTION = option(
    "--every", "keep running, with an increment this often, such as '10 minutes'"
)
_PARQUET_STORE_OPTION = folder("--store", "folder of the store")
_SYNTHETIC_SIZES = {
    "active_advertisers": "advertisers in the list of active ones",
    "inactive_advertisers": "advertisers that only the logs know",
    "products_per_advertiser": "size of each catalog",
    "view_rows": "rows of the site log",
    "ad_rows": "rows of the ad log",
    "seed": "equal seeds give equal rows",
}


def _run_streaming_job(
    job: StreamJob, streams: list[DataFrame], trigger_interval: str | None
) -> None:
    if trigger_interval:
        job.start(*streams, processingTime=trigger_interval).awaitTermination()
    else:
        job.catch_up(*streams)


@commands.add(
    *_RANKING_OPTIONS,
    _LOGICAL_DATE_OPTION,
    option("--handoffs", "folder for the tasks' CSV results", metavar="URI"),
    option("--task", "do only this task", choices=list(TASKS)),
    option("--resume", "do only the unfinished tasks", action="store_true"),
    option(
        "--run-id",
        "names the run, if its input files keep changing while it is under way",
    ),
)
def daily(spark: SparkSession, args: Namespace) -> None:
    """Filter the logs, rank with both models and store the next day's recommendations.

    With --handoffs, the run is split into five tasks that can be run and resumed individually.
    Otherwise it runs as a single query plan with no intermediate output, which is much faster on
    large logs.
    """
    if (args.task or args.resume) and not args.handoffs:
        raise UsageError("--task and --resume need --handoffs")
    if args.task and args.resume:
        raise UsageError("give either --task or --resume")
    inputs = open_inputs(spark, args)
    store = open_store(spark, args)
    if not args.handoffs:
        run_single_pass(args.date, inputs, store, args.k)
        return
    run = DailyRun(args.date, inputs, args.handoffs, store, args.k, args.run_id)
    if args.task:
        run.run_task(args.task)
    elif args.resume:
        run.resume()
    else:
        run.run()


@commands.add(*_RANKING_OPTIONS, _LOGICAL_DATE_OPTION, *_INGEST_OPTIONS)
def daily_from_files(spark: SparkSession, args: Namespace) -> None:
    """Ingest new CSV files, rank all ingested records and store the next day's recommendations.

    Only the list of active advertisers is read from --inputs.
    """
    advertisers = open_inputs(spark, args).advertisers
    store = open_store(spark, args)
    ingest_job = FileIngest(spark, args.warehouse)
    ingest_job.catch_up(read_landing_folder(spark, args.landing, stream=True))
    run_from_warehouse(args.date, ingest_job.warehouse, advertisers, store, args.k)


@commands.add(
    *_RANKING_OPTIONS,
    _LOGICAL_DATE_OPTION,
    folder("--totals", "folder of the running totals"),
    option("--load", "a number that names this load", type=int, required=True),
)
def daily_from_totals(spark: SparkSession, args: Namespace) -> None:
    """Merge an incremental load into running totals and store the next day's recommendations.

    The logs in --inputs must contain only this load's rows. Merging a load is idempotent.
    """
    inputs = open_inputs(spark, args)
    totals = ProductTotals(spark, args.totals)
    if not totals.merge(args.load, inputs.ads, inputs.views):
        log.info("load %d was merged before", args.load)
    run_from_totals(
        args.date, totals, inputs.advertisers, open_store(spark, args), args.k
    )


@commands.add(*_RANKING_OPTIONS, date_option("--date", "the serving day"))
def rerun(spark: SparkSession, args: Namespace) -> None:
    """Recompute and upsert recommendations for the given serving date."""
    backfill.rerun_serving_date(
        open_inputs(spark, args), open_store(spark, args), args.date, args.k
    )


@commands.add(
    *_RANKING_OPTIONS,
    date_option("--first", "the first logical date"),
    date_option("--last", "the last logical date"),
    option("--missing-only", "leave the stored days as they are", action="store_true"),
    option(
        "--as-listed",
        "take each day's advertisers from advertiser_lists",
        action="store_true",
    ),
)
def catch_up(spark: SparkSession, args: Namespace) -> None:
    """Backfill recommendations for every logical date in a range."""
    if args.missing_only and args.as_listed:
        raise UsageError("give either --missing-only or --as-listed")
    inputs = open_inputs(spark, args)
    store = open_store(spark, args)
    date_range = get_date_range(args)
    if args.missing_only:
        filled_dates = backfill.fill_missing_days(
            inputs, store, date_range.shifted(SERVING_DELAY_DAYS), args.k
        )
        log.info("filled %d day(s)", len(filled_dates))
    elif args.as_listed:
        if failed_dates := backfill.catch_up_with_daily_advertisers(
            inputs, store, date_range, args.k
        ):
            raise RejectedRowsError(f"{len(failed_dates)} day(s) were not stored")
    else:
        backfill.catch_up(inputs, store, date_range.first, date_range.last, args.k)


@commands.add(
    *INPUT_OPTIONS,
    TOP_K_OPTION,
    date_option("--first", "the first serving day"),
    date_option("--last", "the last serving day"),
    folder("--table", "folder of the table of past lists"),
    option(
        "--trailing-days", "count only this many days before each day", type=positive
    ),
)
def backfill_history(spark: SparkSession, args: Namespace) -> None:
    """Write point-in-time recommendations for each date, using only earlier events."""
    inputs = open_inputs(spark, args)
    date_range = get_date_range(args)
    backfill.backfill_history(
        inputs, args.table, date_range, args.trailing_days, args.k
    )


@commands.add(
    *INPUT_OPTIONS,
    *STORE_OPTIONS,
    folder("--report", "folder for rejected lines and outcomes"),
)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Validate the staged score files and upsert the valid batches.

    If any batch fails, the command fails after committing the other batches.
    """
    store = open_store(spark, args)
    publish_fn = (
        publish_to_database if isinstance(store, SqlDatabase) else publish_to_store
    )
    outcomes_df = publish_fn(*open_inputs(spark, args).staged, store, args.report)
    if not outcomes_df.filter(~F.col("committed")).isEmpty():
        raise RejectedRowsError(f"some batches were not stored; see {args.report}")


@commands.add(
    folder("--ctr", "CSV file or folder with the click-rate model's result"),
    folder("--views", "CSV file or folder with the popularity model's result"),
    *STORE_OPTIONS,
    option("--report", "folder for the skipped lines", metavar="URI"),
)
def publish_files(spark: SparkSession, args: Namespace) -> None:
    """Atomically upsert the plain CSV results of both models."""
    publish_result_files(
        spark, args.ctr, args.views, open_store(spark, args), args.report
    )


@commands.add(*_INGEST_OPTIONS, _TRIGGER_INTERVAL_OPTION)
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest new files from a landing directory into typed log tables."""
    files_df = read_landing_folder(spark, args.landing, stream=True)
    _run_streaming_job(FileIngest(spark, args.warehouse), [files_df], args.every)


@commands.add(
    option("job", "the streaming job", choices=list(STREAM_JOBS)),
    folder(
        "--inputs", "folder of the tables; new Parquet files land in <table>.parquet/"
    ),
    folder("--state", "folder of the job's checkpoint and tables"),
    _TRIGGER_INTERVAL_OPTION,
    option(
        "--max-files",
        "the most files of a table that one increment takes",
        type=positive,
    ),
)
def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on new input files."""
    inputs = Inputs(spark, args.inputs)
    job = STREAM_JOBS[args.job].over(inputs, args.state)
    streams = [inputs.stream(name, args.max_files) for name in job.streamed_tables]
    _run_streaming_job(job, streams, args.every)


@commands.add(
    option("model", "the model", choices=list(MODELS)),
    *INPUT_OPTIONS,
    date_option("--first", "the first day of the period to predict, or else to fit on"),
    date_option("--last", "the last day of that period"),
    folder("--out", "a new folder for the model's rows and its report"),
)
def fit(spark: SparkSession, args: Namespace) -> None:
    """Fit a model and save its output with an evaluation report."""
    fit_and_save(args.model, open_inputs(spark, args), get_date_range(args), args.out)


@commands.add(
    option("log", "the log", choices=list(LOGS)),
    *INPUT_OPTIONS,
    folder("--out", "data folder"),
)
def export_log(spark: SparkSession, args: Namespace) -> None:
    """Export a log to <out>/<log>.csv, sorted by date, overwriting any previous export."""
    if Folder(spark, args.inputs).is_at(args.out):
        raise UsageError(
            "--out must differ from --inputs, or the export would replace its source"
        )
    exports.export_log(
        open_inputs(spark, args).table(args.log), f"{args.out}/{args.log}.csv"
    )


@commands.add(*STORE_OPTIONS, folder("--out", "folder of the export"))
def export_documents(spark: SparkSession, args: Namespace) -> None:
    """Export each list's JSON response to <out>/documents, overwriting any previous export."""
    exports.export_documents(
        open_existing_store(spark, args).read(), f"{args.out}/documents"
    )


@commands.add(
    *INPUT_OPTIONS,
    *STORE_OPTIONS,
    date_option("--today", "today"),
    folder("--out", "folder of the export"),
)
def export_histories(spark: SparkSession, args: Namespace) -> None:
    """Export advertiser history responses to <out>/histories, overwriting any previous export.

    Only the list of active advertisers is read from --inputs.
    """
    stored_df = open_existing_store(spark, args).read()
    advertisers = open_inputs(spark, args).advertisers
    exports.export_histories(
        stored_df, advertisers, f"{args.out}/histories", args.today
    )


@commands.add(
    _PARQUET_STORE_OPTION,
    folder("--quarantine", "folder of the removed rows"),
    TOP_K_OPTION,
)
def repair(spark: SparkSession, args: Namespace) -> None:
    """Quarantine stored rows that have invalid metrics or exceed the list size limit."""
    if Folder(spark, args.store).is_at(args.quarantine):
        raise UsageError("--quarantine must be another folder than --store")
    store = open_existing_parquet_store(spark, args.store)
    repaired_dates = repair_store(
        store, open_quarantine(spark, args.quarantine), args.k
    )
    log.info("mended %d day(s)", len(repaired_dates))


@commands.add(
    _PARQUET_STORE_OPTION,
    folder("--archive", "folder of the archive"),
    date_option("--today", "today"),
)
def archive(spark: SparkSession, args: Namespace) -> None:
    """Move date partitions older than the history window from a Parquet store to an archive."""
    store = open_existing_parquet_store(spark, args.store)
    archive_store = RecommendationStore(spark, args.archive)
    log.info(
        "archived %d day(s)", len(archive_old_dates(store, archive_store, args.today))
    )


@commands.add(
    folder("--out", "data folder for the three inputs"),
    *(
        option(f"--{name.replace('_', '-')}", help_text, type=int)
        for name, help_text in _SYNTHETIC_SIZES.items()
    ),
)
def generate(spark: SparkSession, args: Namespace) -> None:
    """Generate synthetic CSV inputs for a daily run."""
    sizes = {name: getattr(args, name) for name in _SYNTHETIC_SIZES}
    overrides = {name: size for name, size in sizes.items() if size is not None}
    write_inputs(spark, SyntheticLogs(**overrides), args.out)
