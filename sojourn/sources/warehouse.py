"""Table storage for job results, defined by a directory, a database and a file format."""

import json
import logging
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    avg,
    collect_set,
    concat_ws,
    lit,
    spark_partition_id,
    when,
)
from pyspark.sql.types import StructType

from sojourn.sources import catalog
from sojourn.sources.feeds import resolve_provider
from sojourn.sources.folders import Folder
from sojourn.sources.scratch import new_scratch_path

DEFAULT_FORMAT = "parquet"
NO_BATCH = -1
# Metadata directories for table snapshots and view definitions.
EDITIONS, VIEWS = "_editions", "_views"
# Prefix of the empty marker file that commits a snapshot; the version number follows the dot.
COMMIT_MARKER_PREFIX = "complete."
# Sentinel partition key for unpartitioned tables.
UNPARTITIONED = ""
SLOT_COLUMN = "_side"
# Shuffle before writing if the output files would otherwise average fewer rows than this.
MIN_FILE_ROWS = 5_000
# By default a task reads at most this many files, and therefore at most this many table partitions.
MAX_OPEN_FILES = 32
MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

log = logging.getLogger(__name__)


def has_enough_rows_per_file(df: DataFrame, *partition_by: str) -> bool:
    """Return whether writing ``df`` unshuffled averages at least ``MIN_FILE_ROWS`` rows per file.

    This scans the partition columns, so it is best suited to DataFrames read directly from files.
    """
    file_keys_df = df.select(spark_partition_id().alias("_task"), *partition_by)
    (avg_rows,) = (
        file_keys_df.groupBy(file_keys_df.columns).count().agg(avg("count")).first()
    )
    return avg_rows is not None and avg_rows >= MIN_FILE_ROWS


def rebalance(df: DataFrame, *partition_by: str) -> DataFrame:
    """Add a rebalance hint to coalesce small partitions and split large ones across tasks."""
    return df.hint("rebalance", *partition_by)


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers, unless the session already configures them.

    Spark otherwise sorts each task's rows by partition before writing. A task that copies rows
    directly from files then buffers them all, at ten times their on-disk size. A task that writes
    more than ``MAX_OPEN_FILES`` partitions still falls back to sorting its remaining rows.
    """
    was_unset = spark.conf.get(MAX_OPEN_FILES_SETTING, None) is None
    if was_unset:
        spark.conf.set(MAX_OPEN_FILES_SETTING, MAX_OPEN_FILES)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(MAX_OPEN_FILES_SETTING)


class TableSnapshot(NamedTuple):
    """Metadata for one version of a table.

    ``sides`` maps each partition, such as ``month=2024-01``, to its active slot (``a`` or ``b``).
    ``last_batch`` is the last input batch included in the table. ``layout`` identifies a hidden
    partitioning scheme, whose columns are used only for pruning and are not part of the data.
    """

    number: int
    table_format: str
    columns: str
    partition_by: list[str]
    sides: dict[str, str]
    last_batch: int = NO_BATCH
    layout: str = ""

    def folder(self, partition: str = UNPARTITIONED) -> str:
        """Return a partition's data path relative to the table directory."""
        slot = self.sides[partition]
        return (
            slot if partition == UNPARTITIONED else f"{partition}/{SLOT_COLUMN}={slot}"
        )


class Warehouse:
    """Stores DataFrames as external tables without exposing partial writes to readers.

    Each table or partition has two directories, called slots. A write is *staged* in the inactive
    slots and then *published*: its snapshot metadata is committed and the catalog is updated.
    A failed write leaves the previous version readable, and the next write overwrites its
    leftover files. The metadata also lets a session with an empty catalog re-register the tables.

    Without a ``table_format``, each table keeps its existing format. Concurrent writes to the
    same table are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        root_dir: str,
        database: str,
        table_format: str | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, root_dir)
        self.database = database
        self.table_format = table_format
        self._registered: dict[str, TableSnapshot] = {}
        catalog.create_database(spark, database, self.folder.child(f"{database}.db"))

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in scratch storage that lasts until the application exits."""
        return cls(spark, new_scratch_path(spark), f"sojourn_{uuid.uuid4().hex[:12]}")

    def make_current(self) -> None:
        """Set the session's current database so that SQL can use unqualified table names."""
        self.spark.catalog.setCurrentDatabase(catalog.quoted(self.database))

    def qualified(self, name: str) -> str:
        """Return the database-qualified table name, quoted for SQL."""
        return catalog.quoted(self.database, name)

    def edition(self, name: str) -> TableSnapshot | None:
        """Return the latest published snapshot, registering it if needed, or None if absent."""
        cached = self._registered.get(name)
        metadata_dir = f"{EDITIONS}/{name}"
        if cached and not self.folder.exists(
            f"{metadata_dir}/{COMMIT_MARKER_PREFIX}{cached.number + 1}"
        ):
            return cached
        markers = [
            entry
            for entry in self.folder.names(metadata_dir)
            if entry.startswith(COMMIT_MARKER_PREFIX)
        ]
        if not markers:
            return None
        version = max(
            int(marker.removeprefix(COMMIT_MARKER_PREFIX)) for marker in markers
        )
        self._register(
            name,
            TableSnapshot(
                **json.loads(self.folder.read(f"{metadata_dir}/{version % 2}.json"))
            ),
        )
        return self._registered[name]

    def format_of(self, name: str) -> str:
        """Return the file format to use for a full overwrite of a table."""
        snapshot = self.edition(name)
        return self.table_format or (
            snapshot.table_format if snapshot else DEFAULT_FORMAT
        )

    def register_all(self) -> list[str]:
        """Register all stored tables and views in the catalog and return the table names."""
        tables = [
            name for name in sorted(self.folder.names(EDITIONS)) if self.edition(name)
        ]
        for view in self.folder.names(VIEWS):
            self._register_view(view, self.folder.read(f"{VIEWS}/{view}"))
        return tables

    def define_view(self, name: str, query: str) -> None:
        """Store and register a view whose ``query`` references tables as ``{database}.table``."""
        self.folder.write(f"{VIEWS}/{name}", query)
        self._register_view(name, query)

    def table(self, name: str) -> DataFrame:
        """Read a stored table by name."""
        snapshot = self.edition(name)
        df = self.spark.table(self.qualified(name))
        return df.drop(*snapshot.partition_by) if snapshot and snapshot.layout else df

    def overwrite(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df``, which may be derived from it, and read it back."""
        return self.publish(name, self.stage(name, df))

    def report(self, name: str, metrics_df: DataFrame) -> None:
        """Write a small DataFrame of run metrics to a table and log each row."""
        for row in self.overwrite(name, metrics_df).collect():
            log.info("%s: %s", name, row.asDict())

    def stage(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        *,
        replacing: Collection[str] | None = None,
        arranged: bool = False,
    ) -> TableSnapshot:
        """Write a table's next snapshot, which is not visible to readers until published.

        With ``replacing``, only those partitions and the ones present in ``df`` are replaced;
        all others are left untouched. Partition values must be non-null and contain only letters,
        digits and dashes. Rows are first rebalanced by partition, unless ``arranged`` indicates
        that they are already well distributed.
        """
        previous = self.edition(name)
        active_slots = previous.sides if previous else {}
        retained_slots = {}
        table_format = self.format_of(name)
        if previous and replacing is not None:
            retained_slots = {
                partition: active_slots[partition]
                for partition in active_slots.keys() - replacing
            }
            table_format = previous.table_format

        def get_inactive_slot(partition: str) -> str:
            return "b" if active_slots.get(partition) == "a" else "a"

        if partition_by:
            slot_b_targets = [
                partition
                for partition in active_slots
                if get_inactive_slot(partition) == "b"
            ]
            df = df if arranged else rebalance(df, *partition_by)
            written_partitions = self._write_partitions(
                name, df, partition_by, slot_b_targets, table_format
            )
        else:
            written_partitions = [UNPARTITIONED]
            self.write_files(
                name, df, f"{name}/{get_inactive_slot(UNPARTITIONED)}", table_format
            )
        return TableSnapshot(
            previous.number + 1 if previous else 0,
            table_format,
            df.schema.toNullable().toDDL(),
            list(partition_by),
            retained_slots
            | {
                partition: get_inactive_slot(partition)
                for partition in written_partitions
            },
        )

    def restage(self, name: str, df: DataFrame) -> TableSnapshot:
        """:meth:`stage` a full rewrite, preserving the table's partitioning and last batch ID."""
        previous = self.edition(name)
        skip_rebalance = bool(previous.partition_by) and has_enough_rows_per_file(
            df, *previous.partition_by
        )
        with unsorted_writes(df.sparkSession):
            snapshot = self.stage(
                name, df, previous.partition_by, arranged=skip_rebalance
            )
        return snapshot._replace(last_batch=previous.last_batch, layout=previous.layout)

    def staged(self, name: str, snapshot: TableSnapshot) -> DataFrame:
        """Read a snapshot directly from its files, whether or not it is published."""
        schema = StructType.fromDDL(snapshot.columns)
        reader = self.spark.read.schema(schema).format(
            resolve_provider(snapshot.table_format)
        )
        if snapshot.partition_by and snapshot.sides:
            reader = reader.option("basePath", self.folder.child(name))
        return reader.load(list(self._locations(name, snapshot).values())).select(
            *map(catalog.quoted, schema.names)
        )

    def publish(self, name: str, snapshot: TableSnapshot) -> DataFrame:
        """Commit a staged snapshot as the table's current version and read it back."""
        metadata_dir = f"{EDITIONS}/{name}"
        self.folder.write(
            f"{metadata_dir}/{snapshot.number % 2}.json", json.dumps(snapshot._asdict())
        )
        self.folder.touch(f"{metadata_dir}/{COMMIT_MARKER_PREFIX}{snapshot.number}")
        self._register(name, snapshot)
        return self.table(name)

    def write_files(
        self,
        name: str,
        df: DataFrame,
        relative_path: str,
        table_format: str,
        *partition_by: str,
    ) -> None:
        """Overwrite a directory of table ``name``, or only the partitions present in ``df``."""
        writer = df.write.format(resolve_provider(table_format)).mode("overwrite")
        writer = writer.partitionBy(*partition_by).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.save(self.folder.child(relative_path))

    def _write_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str],
        slot_b_targets: list[str],
        file_format: str,
    ) -> list[str]:
        """Write ``slot_b_targets`` to slot b and the rest to slot a; return written partitions."""
        partition = concat_ws("/", *(concat_ws("=", lit(c), c) for c in partition_by))
        observation = Observation()
        output_df = df.withColumn(
            SLOT_COLUMN, when(partition.isin(slot_b_targets), "b").otherwise("a")
        )
        output_df = output_df.observe(
            observation, collect_set(partition).alias("partitions")
        )
        self.write_files(name, output_df, name, file_format, *partition_by, SLOT_COLUMN)
        return list(observation.get["partitions"])

    def _locations(self, name: str, snapshot: TableSnapshot) -> dict[str, str]:
        return {
            partition: self.folder.child(f"{name}/{snapshot.folder(partition)}")
            for partition in snapshot.sides
        }

    def _register(self, name: str, snapshot: TableSnapshot) -> None:
        is_new = catalog.register_table(
            self.spark,
            self.qualified(name),
            self._locations(name, snapshot).get(UNPARTITIONED)
            or self.folder.make(name),
            snapshot.table_format,
            schema=StructType.fromDDL(snapshot.columns),
            partition_by=snapshot.partition_by,
        )
        if snapshot.partition_by:
            self._register_partitions(name, snapshot, is_new)
        self._registered[name] = snapshot

    def _register_partitions(
        self, name: str, snapshot: TableSnapshot, is_new: bool
    ) -> None:
        """Sync catalog partitions, applying only the diff if the catalog's snapshot is known."""
        table = self.qualified(name)
        table_dir = self.folder.child(name)
        known_snapshots = {
            f"{table_dir}@{s.number}": s
            for s in (self._registered.get(name), snapshot)
            if s
        }
        if is_new:
            current_locations = {}
        elif catalog_snapshot := known_snapshots.get(
            catalog.get_table_property(self.spark, table, "edition")
        ):
            current_locations = self._locations(name, catalog_snapshot)
        else:
            current_locations = dict.fromkeys(
                catalog.list_partitions(self.spark, table)
            )
        catalog.sync_partitions(
            self.spark, table, current_locations, self._locations(name, snapshot)
        )
        catalog.set_table_property(
            self.spark, table, "edition", f"{table_dir}@{snapshot.number}"
        )

    def _register_view(self, name: str, query: str) -> None:
        query = query.format(database=catalog.quoted(self.database))
        catalog.register_view(self.spark, self.qualified(name), query)
