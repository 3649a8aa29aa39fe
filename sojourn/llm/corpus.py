"""Helpers to read documents, process them in bounded Arrow batches, and materialize results."""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sojourn.operators.joins import lookup_join
from sojourn.sources.feeds import feed_path
from sojourn.sources.scratch import Stored, materialize_with_count

# Approximate number of text bytes converted to Python objects at a time.
SLICE_BYTES = 1 << 20
# Number of rows per output batch returned to Spark.
BATCH_ROWS = 1024

# Composite key that identifies a document even when ids are duplicated or null.
DOCUMENT_KEY = ["doc_id", "variant"]

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(feed_path(data_dir, name))


def doc_id() -> Column:
    """Return ``doc_id`` cast to a 64-bit integer."""
    return col("doc_id").cast("bigint").alias("doc_id")


def sanitized_text() -> Column:
    """Return ``text``, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def text_bytes() -> Column:
    """Return ``text`` as binary, replacing null with empty bytes."""
    return coalesce(col("text").cast("binary"), lit(b"")).alias("text")


def text_hash() -> Column:
    """Hash ``text`` into ``variant``, which distinguishes documents that share an id."""
    return xxhash64(sanitized_text()).alias("variant")


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]],
    schema: str,
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Apply ``func`` to each partition, mapping Arrow batches to tuples that match ``schema``."""
    pa_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(func(batches), batch_rows):
            columns = [
                pa.array(values, field.type)
                for values, field in zip(zip(*rows), pa_schema)
            ]
            yield pa.record_batch(columns, schema=pa_schema)

    return df.mapInArrow(map_partition, schema)


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Like :func:`map_batches`, but pass the input rows to ``func`` as tuples."""
    return map_batches(
        df, lambda batches: func(iter_tuples(batches)), schema, batch_rows
    )


def iter_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples, converting one slice at a time."""
    for batch_slice in slice_batches(batches):
        yield from zip(*(column.to_pylist() for column in batch_slice.columns))


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into slices of about ``target_bytes`` of text and list data."""
    for batch in filter(len, batches):
        row_bytes = np.zeros(len(batch), np.int64)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.binary(),
                pa.large_string(),
                pa.large_binary(),
            ):
                row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
            elif pa.types.is_list(column.type):
                row_bytes += 8 * pc.list_value_length(column).fill_null(0).to_numpy()
        split_points = np.flatnonzero(np.diff(np.cumsum(row_bytes) // target_bytes)) + 1
        for start, stop in pairwise([0, *split_points, len(batch)]):
            yield batch.slice(start, stop - start)


def batch_by_weight[T](
    items: Iterable[T], weight_fn: Callable[[T], int], target: int
) -> Iterator[list[T]]:
    """Batch consecutive items, ending each batch once its total weight reaches ``target``."""
    batch, total_weight = [], 0
    for item in items:
        batch.append(item)
        total_weight += weight_fn(item)
        if total_weight >= target:
            yield batch
            batch, total_weight = [], 0
    if batch:
        yield batch


def store(df: DataFrame) -> Stored:
    """Materialize ``df`` to shared storage and delete its shuffle files from executor disks.

    Those files are never read again, but Spark would otherwise keep them until garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return Stored(*materialize_with_count(df))
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def nest_rows(docs: DataFrame) -> DataFrame:
    """Select the document key, nesting all columns in a ``row`` struct to avoid name collisions."""
    return docs.select(doc_id(), text_hash(), struct("*").alias("row"))


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_df`` on the document key, preserving all columns."""
    keys = store(excluded_df.select(DOCUMENT_KEY).distinct())
    return lookup_join(
        nest_rows(docs), keys.join_side(), DOCUMENT_KEY, "left_anti"
    ).select("row.*")
