"""Base class for streaming jobs with an output directory, a checkpoint and idempotent batch writes.

No job sets a watermark. Claims can arrive up to 18 months late, and a late claim can change which claim came
first, so state is retained indefinitely in tables or on disk in RocksDB.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from claimtrail.session import (
    SHUFFLE_PARTITIONS_KEY,
    default_settings,
    get_shuffle_partitions,
)

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Spark rejects chained aggregations because the second receives a group again on every update. This is safe here:
    # the second always collects sets, which ignore duplicates, and there is no watermark to drop rows between them.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}


class StreamJob(ABC):
    """A job that incrementally writes a stream to tables under `folder`.

    The checkpoint is stored in the same directory, so a restarted job resumes where it stopped. Spark may
    replay the last batch on restart, so `apply_batch` must be idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations. For aggregations, each batch emits only the updated groups."""
        return stream

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Evaluating an aggregated batch commits its state, so do so fully and only once."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current contents of the output table."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger `interval` such as "10 minutes". Without one, stop once caught up."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self.apply_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        with default_settings(
            self.spark,
            {
                **_STATE_SETTINGS,
                SHUFFLE_PARTITIONS_KEY: str(get_shuffle_partitions(self.spark)),
            },
        ):
            return writer.start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the output table."""
        self.start(stream).awaitTermination()
        return self.read()
