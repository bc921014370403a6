"""Runner for streaming queries that write to result tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from floorcost import files
from floorcost.sinks import KeyedTable
from floorcost.sources.streams import FileStreamSource
from floorcost.workspace import output_folder

# Late data must always be processed, so state is never evicted and belongs on disk, not the heap.
# These defaults apply only if the cluster has not set them.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a file stream.

    By default the query processes all available files and stops, which suits scheduled runs. With
    an ``every`` interval, such as ``"5 minutes"``, it polls for new files until it is stopped.
    """

    files_per_batch: int | None = None
    every: str | None = None


class StreamRun:
    """One run of a streaming job, whose tables and checkpoint share one output directory."""

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        output_dir: str | None,
        name: str,
        pace: Pace,
    ):
        self.spark = spark
        self.source_dir = source_dir
        self.folder = output_folder(spark, output_dir, name)
        self.pace = pace
        self.sources: list[FileStreamSource] = []

    def read(self, table: str) -> DataFrame:
        self.sources.append(FileStreamSource(self.spark, self.source_dir, table))
        return self.sources[-1].read(self.pace.files_per_batch)

    def table(self, name: str, key: Sequence[str]) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/{name}", key)

    def consume(
        self, stream_df: DataFrame, on_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``on_batch`` with each micro-batch's new rows or updated aggregates and its batch ID.

        If no data has ever arrived, it is called once with an empty batch to create the job's tables.
        A file with a missing or mistyped column fails the query before its batch writes anything.
        """

        def validate_and_process(batch_df: DataFrame, batch_id: int) -> None:
            for source in self.sources:
                source.check_new_files()
            on_batch(batch_df, batch_id)

        for name, value in STATE_DEFAULTS.items():
            if self.spark.conf.get(name, None) is None:
                self.spark.conf.set(name, value)
        trigger = (
            {"processingTime": self.pace.every}
            if self.pace.every
            else {"availableNow": True}
        )
        checkpoint_dir = f"{self.folder}/progress"
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(validate_and_process)
            .trigger(**trigger)
        )
        query = writer.option("checkpointLocation", checkpoint_dir).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not files.glob(self.spark, checkpoint_dir, "commits/*"):
            on_batch(self.spark.createDataFrame([], stream_df.schema), -1)
