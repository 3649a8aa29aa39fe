"""Base classes for streaming jobs: file sources, checkpointing and idempotent batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sojourn.sources.feeds import (
    detect_feed_format,
    feed_path,
    feed_schema,
    resolve_provider,
)
from sojourn.sources.folders import Folder
from sojourn.sources.incremental import KeyedTable
from sojourn.sources.scratch import new_scratch_path
from sojourn.sources.warehouse import Warehouse

# State is unbounded without a watermark. RocksDB keeps it off-heap and checkpoints only changes.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
FILES_PER_BATCH = 1000
# By default, Spark ignores files that are a week older than the newest one it has seen.
UNLIMITED_FILE_AGE = "36500d"


class FeedSource(NamedTuple):
    """The input directory, file format and reader options of a feed."""

    folder: str
    file_format: str
    options: Mapping[str, object]

    def stream(self, spark: SparkSession, columns: str) -> DataFrame:
        """Read the feed as a stream. The checkpoint tracks files so that each is read once."""
        reader = spark.readStream.schema(columns).format(
            resolve_provider(self.file_format)
        )
        return reader.options(maxFileAge=UNLIMITED_FILE_AGE, **self.options).load(
            self.folder
        )


class StreamJob(ABC):
    """A streaming job that incrementally updates the table ``name`` from file sources.

    The checkpoint is stored in the warehouse alongside the tables. After a failure, Spark retries
    the last micro-batch with the same batch ID and files, so ``store`` must be idempotent.
    """

    name: ClassVar[str]
    # Maps each input feed to the columns that the job reads from it.
    feeds: ClassVar[Mapping[str, Sequence[str]]]

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self._progress = f"{self.name}_progress"

    @property
    def has_started(self) -> bool:
        """Whether a checkpoint from a previous run exists."""
        return self.warehouse.folder.exists(self._progress)

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the output stream from the input streams, given in the order of ``feeds``."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the target tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the output table."""

    def start(
        self,
        input_dir: str,
        *,
        files_per_batch: int = FILES_PER_BATCH,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Call :meth:`follow` on each feed's directory in ``input_dir``, listing files recursively.

        The directory is named ``<feed>.parquet``, ``<feed>.avro``, or just ``<feed>`` for Parquet.
        """
        spark = self.warehouse.spark
        options = {"maxFilesPerTrigger": files_per_batch, "recursiveFileLookup": True}

        def resolve_source(feed: str) -> FeedSource:
            if Folder(spark, input_dir).exists(feed):
                return FeedSource(f"{input_dir}/{feed}", "parquet", options)
            file_format = detect_feed_format(spark, input_dir, feed)
            return FeedSource(
                feed_path(input_dir, feed, file_format), file_format, options
            )

        return self.follow(list(map(resolve_source, self.feeds)), interval)

    def follow(
        self, sources: Sequence[FeedSource], interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with one source per entry in ``feeds``, resuming from the checkpoint.

        With a trigger ``interval`` such as ``"5 minutes"``, the query runs until it is stopped.
        Without one, it processes all available files and terminates.
        """
        spark = self.warehouse.spark
        streams = [
            source.stream(spark, feed_schema(feed, columns))
            for source, (feed, columns) in zip(sources, self.feeds.items(), strict=True)
        ]
        writer = (
            self.transform(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", self.warehouse.folder.child(self._progress))
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .foreachBatch(self.store)
        )
        with _use_default_settings(spark, STATE_DEFAULTS):
            return writer.start()

    def catch_up(
        self, input_dir: str, *, files_per_batch: int = FILES_PER_BATCH
    ) -> None:
        """Process the files that have arrived since the last run, blocking until done."""
        self.start(input_dir, files_per_batch=files_per_batch).awaitTermination()


class AggregateJob(StreamJob):
    """A streaming aggregation that upserts its updated groups into a keyed table."""

    columns: ClassVar[str]
    key: ClassVar[Sequence[str]]

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.table = KeyedTable(
            warehouse, self.name, self.columns, self.key, self.block()
        )
        self._latest_batch = new_scratch_path(warehouse.spark)

    @abstractmethod
    def block(self) -> Column:
        """Return the expression that maps a key to its table partition."""

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > self.table.last_batch:
            self.table.merge(self._detached(batch_df), batch_id)
        else:
            # The batch is already written, but Spark commits its state only if it is evaluated.
            batch_df.write.format("noop").mode("append").save()

    def result(self) -> DataFrame:
        return self.table.rows()

    def _detached(self, batch_df: DataFrame) -> DataFrame:
        """Materialize a micro-batch and read it back in the warehouse's session.

        A plan that references the original batch twice misses the cache and updates the state
        again. The streaming session also disables adaptive query execution, so rows would not be
        coalesced by table partition: every task would write a small file to every partition.
        """
        batch_df.write.mode("overwrite").parquet(self._latest_batch)
        return self.warehouse.spark.read.schema(batch_df.schema).parquet(
            self._latest_batch
        )


@contextmanager
def _use_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs; a query copies them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
