"""Replay stored tables through a streaming job to test it on historical data before deployment."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortlist.session import default_settings, run_concurrently
from shortlist.sources.files import Folder
from shortlist.sources.scratch import create_scratch_dir
from shortlist.streaming.job import StreamJob

# By default, each task sorts all its rows before a partitioned write. These rows are already
# ordered by increment, so a task only needs one open file for each of the few increments it sees.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}
# A row group cannot be split across tasks. At the default size, a few tasks would read an entire
# increment and hold all its counters. This value matches Spark's minimum split size.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": 4 * 2**20}


class _ReplaySource:
    """A temporary copy of a table, partitioned by increment and delivered by directory renames."""

    def __init__(self, table: DataFrame, increments: int) -> None:
        spark = table.sparkSession
        self._folder = Folder(spark, create_scratch_dir(spark, "replay"))
        indexed_df = table.withColumn("position", F.monotonically_increasing_id())
        quantiles = [step / increments for step in range(1, increments + 1)]
        upper_bounds = (
            indexed_df.agg(F.percentile_approx("position", quantiles, 100)).first()[0]
            or []
        )
        increment_col = sum(
            ((F.col("position") > bound).cast("int") for bound in upper_bounds[:-1]),
            F.lit(0),
        )
        increments_df = indexed_df.select(
            *table.columns, increment_col.alias("increment")
        )
        writer = increments_df.write.options(**_SMALL_ROW_GROUP_OPTIONS)
        writer.parquet(f"{self._folder.uri}/waiting", partitionBy="increment")
        self.stream = spark.readStream.schema(table.schema).parquet(
            f"{self._folder.uri}/landed/*"
        )

    def land(self, increment_id: int) -> None:
        """Move an increment's files, if any, into the stream's input directory."""
        if self._folder.has(f"waiting/increment={increment_id}"):
            self._folder.rename(
                f"waiting/increment={increment_id}", f"landed/{increment_id}"
            )


def replay(job: StreamJob, *tables: DataFrame, increments: int = 3) -> DataFrame:
    """Deliver all rows of ``tables`` to a new job as file streams, and return its result.

    Rows arrive in their stored order, which reproduces any late-arriving data in a log.
    The job is stopped and restarted from its checkpoint between increments.
    """
    with default_settings(job.spark, _CONCURRENT_WRITERS_CONF):
        sources = run_concurrently(
            job.spark, *(partial(_ReplaySource, table, increments) for table in tables)
        )
    for increment_id in range(increments):
        for source in sources:
            source.land(increment_id)
        job.catch_up(*(source.stream for source in sources))
    return job.result()
