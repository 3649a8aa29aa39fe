"""Skew handling: process keys that are too large for one task separately from the rest.

A key is cheapest to process when its rows share a partition: one shuffle then serves every later
window and aggregation. Only hot keys incur the extra steps that distribute them across tasks.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, pmod, sequence, when

from sojourn.operators.joins import lookup_join, force_shuffle_join

# Approximate row count at which a key is considered hot.
HOT_ROWS = 25_000
# Expected number of sampled rows for a key at that threshold.
SAMPLED_ROWS = 100
# Cap on hot keys. Any key beyond the cap has less than a ten-thousandth of all rows.
MAX_HOT_KEYS = 10_000
# Joins salt this many of the hottest keys and leave the smaller ones to adaptive execution.
SALTED_KEYS = 100
# Target row count for a task that runs several sorts and aggregations.
TASK_ROWS = 250_000

Plan = Callable[[DataFrame, bool], DataFrame]


def find_hot_keys(rows: DataFrame, key: str) -> list:
    """Find the hot values of a column by sampling only that column.

    Sampling affects only how a key is processed, never the result.
    """
    fraction = min(SAMPLED_ROWS / HOT_ROWS, 1.0)
    key_counts = rows.select(key).sample(fraction, seed=0).dropna().groupBy(key).count()
    hot_keys = key_counts.filter(col("count") >= HOT_ROWS * fraction).orderBy(
        desc("count")
    )
    return [row[key] for row in hot_keys.limit(MAX_HOT_KEYS).collect()]


def repartition_by_size(rows: DataFrame, key: Sequence[str], size: int) -> DataFrame:
    """Repartition by ``key``, scaling the partition count with the estimated row count ``size``.

    Spark sizes tasks by compressed bytes, and never creates more than the session's shuffle
    partitions. Every sort and aggregation that shares the shuffle holds another uncompressed
    copy of the rows, so such a task can need fifty times the memory that Spark estimated.
    """
    if size <= TASK_ROWS:
        return rows.repartition(*key)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores * math.ceil(size / TASK_ROWS / cores), *key)


def split_hot_keys(
    rows: DataFrame, key: str, hot: Sequence, transform: Plan, size: int
) -> DataFrame:
    """Run ``transform(df, is_hot)`` separately on ``hot`` and other keys, and union the results.

    Other keys, including null, are partitioned by ``key`` into enough tasks for ``size`` rows.
    Hot keys keep their partitioning, and ``transform`` must not shuffle a key into a single task.
    """
    if not hot:
        return transform(repartition_by_size(rows, [key], size), False)
    is_hot = col(key).isin(list(hot))
    non_hot_result = transform(
        repartition_by_size(rows.filter(~is_hot | col(key).isNull()), [key], size),
        False,
    )
    return non_hot_result.unionByName(transform(rows.filter(is_hot), True))


def is_hot_or_null_key(rows: DataFrame, key: str) -> Column:
    """Return a condition that ``key`` is null or one of its hottest values in ``rows``."""
    return col(key).isNull() | col(key).isin(find_hot_keys(rows, key)[:SALTED_KEYS])


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    how: str = "left",
    *,
    spread_by: str,
    hot: Column | None = None,
) -> DataFrame:
    """Run a shuffled ``lookup_join``, salting ``hot`` keys to spread them over all partitions.

    ``hot`` is a condition on the key; by default it comes from sampling the first key column of
    ``rows``. Hot rows are salted by a hash of ``spread_by``, and their few matches in ``table``
    are replicated for every salt value.
    """
    hot = is_hot_or_null_key(rows, key[0]) if hot is None else hot
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = when(hot, 4 * num_partitions).otherwise(1)
    salted = rows.withColumn("_lane", pmod(F.hash(spread_by), num_salts) + 1)
    replicated = table.withColumn("_lane", explode(sequence(lit(1), num_salts)))
    return lookup_join(
        salted, force_shuffle_join(replicated), [*key, "_lane"], how
    ).drop("_lane")
