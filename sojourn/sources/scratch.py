"""Materialize intermediate results so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from sojourn.operators.joins import broadcast_if_small
from sojourn.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scratch_folders: dict[tuple[str, str], str] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured in ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sojourn-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the checkpoint directory, cleaned up on application exit."""
    checkpoint_dir = get_checkpoint_dir(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if cache_key not in _scratch_folders:
        _scratch_folders[cache_key] = Folder(spark, checkpoint_dir).make_temporary(
            "sojourn-scratch"
        )
    return f"{_scratch_folders[cache_key]}/{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, truncating their lineage.

    Unlike a checkpoint, the written table gives Spark accurate size statistics. Later joins
    broadcast it only when it is small, and size estimates do not compound across iterations.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class Stored(NamedTuple):
    """A materialized DataFrame and its row count."""

    rows: DataFrame
    size: int

    def join_side(self, rows: DataFrame | None = None) -> DataFrame:
        """Return this DataFrame, or ``rows`` reduced from it, with a broadcast hint if small.

        Rows must have only a few numeric columns, so that the row count bounds the size in bytes.
        """
        return broadcast_if_small(self.rows if rows is None else rows, self.size)


def materialize_with_count(rows: DataFrame) -> Stored:
    """Run :func:`materialize`, counting the rows during the write."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, count("*").alias("rows")))
    return Stored(materialized_df, observation.get["rows"])


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
