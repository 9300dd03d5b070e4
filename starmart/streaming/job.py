"""Shared streaming infrastructure: file sources, checkpointing and exactly-once output."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starmart.session import unless_configured
from starmart.storage import files

# State grows with the number of orders, so store it on disk rather than on the executor heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1_000
) -> DataFrame:
    """Read a Parquet file, or the files arriving in a folder, as a stream."""
    # The file stream source rejects a single file's path, but accepts a glob that matches it.
    folder, _, name = files.literal(files.qualify_path(spark, path)).rpartition("/")
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(f"{folder}/{{{name}}}")


@contextmanager
def held(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize a micro-batch and keep it cached while it is written to multiple tables.

    It is evaluated even if a replay skips every write, because evaluation commits its state.
    """
    try:
        df.persist().count()
        yield df
    finally:
        df.unpersist()


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in ``folder`` and resumes from them.

    After a failure, Spark replays a micro-batch with the same batch id, and the output tables skip
    ids that are already committed. Together these guarantee exactly-once output.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply streaming transformations before ``store``. Defaults to a pass-through."""
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of new or changed rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(stream).writeStream.outputMode("update").trigger(**trigger)
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        with unless_configured(self.spark, _ROCKSDB_STATE_SETTINGS):
            return writer.foreachBatch(self.store).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input, stop, and return the ``result``."""
        self.start(stream).awaitTermination()
        return self.result()
