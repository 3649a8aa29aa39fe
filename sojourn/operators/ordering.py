"""Ranking, deduplication and running totals within groups of any size.

A plain window sorts each group in a single task. These operators avoid that for hot groups.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from sojourn.functions.columns import ColumnOrName
from sojourn.operators.joins import KeySet, lookup_join
from sojourn.sources.scratch import materialize, materialize_with_count

GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's latest row by ``order_by``, with partial aggregation before the shuffle."""
    value_cols = [column for column in df.columns if column not in key]
    latest = max_by(struct(*value_cols), struct(*order_by)).alias("_latest")
    return df.groupBy(*key).agg(latest).select(*key, "_latest.*")


def deduplicate(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key``. Rows with the same key must be identical.

    Each task deduplicates locally before the shuffle. With string columns this takes half the
    time of ``dropDuplicates``, and unlike ``distinct`` it leaves the result partitioned by key.
    """
    return top_per_group(df, [key], [key], 1, "_copy").drop("_copy")


def find_duplicate_keys(df: DataFrame, key: str) -> KeySet:
    """Return the values that occur more than once in a numeric column."""
    duplicates = df.groupBy(key).agg(count("*").alias("_copies")).filter("_copies > 1")
    return KeySet(*materialize_with_count(duplicates.select(key)))


def drop_rare_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Run :func:`deduplicate` on wide stored rows, skipping those whose numeric key is unique."""
    duplicate_keys = find_duplicate_keys(df, key)
    return duplicate_keys.outside(df).unionByName(
        deduplicate(duplicate_keys.among(df), key)
    )


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``limit`` rows of each group by ascending ``order_by``, numbered from 1.

    Spark applies the group limit to each partition before the shuffle. If ``limit`` is too
    large for that optimisation, all rows are numbered in parallel instead.
    """
    if limit <= int(df.sparkSession.conf.get(GROUP_LIMIT_SETTING)):
        window = Window.partitionBy(*group_by).orderBy(*order_by)
        ranked = df.withColumn(rank_col, row_number().over(window))
    else:
        ranked = number_rows(df, group_by, order_by, rank_col)
    return ranked.filter(col(rank_col) <= limit).withColumn(
        rank_col, col(rank_col).cast("int")
    )


def number_rows(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    rank_col: str,
    *,
    following: Mapping[str, str] | None = None,
    hot: bool = True,
) -> DataFrame:
    """Number each group's rows from 1 by ascending ``order_by``, which must leave no ties.

    ``following`` maps new column names to the columns whose value they take from the group's
    next row, as ``lead`` does. With ``hot=False``, every group must fit in one task, and a plain
    window is used.

    Otherwise the rows are range-partitioned into evenly sized slices, so a hot group spans many
    slices, and each slice is numbered independently. Range bounds come from a random sample, so
    the slices are materialized to keep them stable across task retries. Groups that span slices
    then get their offsets and lead values from a boundary table of two rows per slice.
    """
    following = following or {}

    def build_window_columns(*partition_by: str) -> dict[str, Column]:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        leads = {name: lead(source).over(window) for name, source in following.items()}
        return {rank_col: row_number().over(window).cast("bigint")} | leads

    if not hot:
        return df.withColumns(build_window_columns(*group_by))

    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    slice_key = ["_slice", *group_by]
    ranked = partitioned.withColumns(build_window_columns(*slice_key))
    if len(partitioned.inputFiles()) > 1:
        boundaries = _summarize_slice_boundaries(
            partitioned, group_by, order_by, following
        )
        is_slice_end = col(rank_col) == col("_size")
        ranked = lookup_join(ranked, broadcast(boundaries), slice_key).withColumns(
            {rank_col: col(rank_col) + coalesce("_before", lit(0))}
            | {
                n: when(is_slice_end, col(f"_next_{n}")).otherwise(col(n))
                for n in following
            }
        )
    return ranked.select(*df.columns, rank_col, *following)


def running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    amount: Column,
    total_col: str,
) -> DataFrame:
    """Add each group's cumulative sum of ``amount`` by ascending ``order_by``, including ties.

    As in :func:`number_rows`, large groups are split into slices, each offset by the preceding sum.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    slice_key = ["_slice", *group_by]
    offset = F.sum("_sum").over(Window.partitionBy(*group_by).orderBy("_slice")) - col(
        "_sum"
    )
    slice_sums = partitioned.groupBy(slice_key).agg(F.sum(amount).alias("_sum"))
    local_total = F.sum(amount).over(Window.partitionBy(slice_key).orderBy(*order_by))
    offsets = slice_sums.select(*slice_key, offset.alias("_before"))
    return lookup_join(
        partitioned.withColumn(total_col, local_total), offsets, slice_key
    ).select(*df.columns, (col(total_col) + col("_before")).alias(total_col))


def _summarize_slice_boundaries(
    partitioned: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    following: Mapping[str, str],
) -> DataFrame:
    """Return the row count, offset and lead values per slice for groups that may span slices."""
    if group_by:
        first_groups = partitioned.groupBy("_slice").agg(
            F.min(struct(*group_by)).alias("_group")
        )
        partitioned = lookup_join(
            partitioned,
            broadcast(first_groups.select("_group.*")),
            group_by,
            "left_semi",
        )
    slice_stats = partitioned.groupBy("_slice", *group_by).agg(
        count("*").alias("_size"),
        *(
            min_by(source, struct(*order_by)).alias(name)
            for name, source in following.items()
        ),
    )
    window = Window.partitionBy(*group_by).orderBy("_slice")
    return slice_stats.select(
        "_slice",
        *group_by,
        "_size",
        (F.sum("_size").over(window) - col("_size")).alias("_before"),
        *(lead(name).over(window).alias(f"_next_{name}") for name in following),
    )
