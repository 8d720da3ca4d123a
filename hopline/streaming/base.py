"""Base class for the streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hopline import storage
from hopline.plans.scratch import create_scratch_folder, scratch_scope
from hopline.sources.outputs import OutputFolder, read_tables


class TableStream(ABC):
    """A streaming job that incrementally updates tables in an output folder.

    Spark tracks progress in ``checkpoint`` and replays an incomplete micro-batch after a restart. ``absorb``
    must be idempotent, which gives exactly-once semantics. There are no watermarks, so late data is
    never dropped.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.folder = OutputFolder(spark, output)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operations."""
        return stream_df

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of prepared rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start consuming ``stream_df`` with optional trigger settings, e.g. ``processingTime="1 minute"``."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._run_batch)
        )
        writer = writer.option("checkpointLocation", self.folder.path("checkpoint"))
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, then stop and return the ``result``."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.result()

    def batch_part(self, table: str, batch_id: int) -> str:
        """Return the relative path of a micro-batch's partition in ``table``. A replay overwrites that partition."""
        return f"{table}/batch={batch_id}"

    def read_batches(self, table: str, schema: str) -> DataFrame:
        """Read the committed batch partitions of ``table``. Only the latest partition can be uncommitted."""
        names = storage.list_child_names(self.spark, self.folder.path(table))
        partitions = [
            f"{table}/{name}"
            for name in sorted(names, key=lambda name: (len(name), name))
        ]
        if partitions and not self.folder.is_finished(partitions[-1]):
            partitions.pop()
        return read_tables(self.spark, list(map(self.folder.path, partitions)), schema)

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # AQE is disabled in the stream's session, so write the batch to Parquet and read it back in the main session.
        with scratch_scope(self.spark):
            path = create_scratch_folder(self.spark, "batch").path
            batch_df.write.parquet(path)
            self.absorb(read_tables(self.spark, [path], batch_df.schema), batch_id)
