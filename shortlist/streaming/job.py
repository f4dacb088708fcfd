"""Base class for streaming jobs: working directory, checkpoint and exactly-once micro-batches.

Jobs do not set watermarks, because late data must never be dropped.
"""

from abc import ABC, abstractmethod
from typing import Any, ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shortlist.session import core_count, default_settings, is_single_process
from shortlist.sources.files import Folder
from shortlist.sources.inputs import Inputs

# State never expires, so use RocksDB to keep it on disk instead of on the executor heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables under ``folder``.

    A job restarted in the same directory resumes from its checkpoint. Spark replays the last
    micro-batch if it may not have completed, so :meth:`apply` must be idempotent.
    """

    # Streaming inputs are passed to :meth:`transform`, and static inputs to the constructor.
    streamed_tables: ClassVar[tuple[str, ...]]
    fixed_tables: ClassVar[tuple[str, ...]] = ()
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @classmethod
    def over(cls, inputs: Inputs, folder: str) -> Self:
        """Create the job, reading its static tables from ``inputs``."""
        return cls(inputs.spark, folder, *map(inputs.table, cls.fixed_tables))

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to :meth:`apply`."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from its tables."""

    def start(self, *streams: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the query, forwarding the ``trigger`` options to ``DataStreamWriter.trigger``."""
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.apply)
        )
        settings = dict(_STATE_STORE_CONF)
        if is_single_process(self.spark):
            # Each shuffle partition has its own state store, and Spark does not coalesce them.
            settings["spark.sql.shuffle.partitions"] = str(core_count(self.spark))
        with default_settings(self.spark, settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def has_started(self) -> bool:
        """Return whether a checkpoint exists in the job's directory."""
        return Folder(self.spark, self.folder).has("checkpoint")

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(*streams, availableNow=True).awaitTermination()
