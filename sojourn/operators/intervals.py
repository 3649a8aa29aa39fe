"""Consecutive runs, sessionization and interval overlaps, without pairwise row comparisons.

Windows here run over one row per key and time point or interval, so the calendar bounds their
size regardless of how many input rows a key has. Callers that have already filtered out hot keys
pass ``hot=False`` to run the window directly over the input rows, which saves a join.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_sub,
    inline,
    lead,
    lit,
    pmod,
    posexplode,
    struct,
    when,
)

from sojourn.functions.columns import ColumnOrName, as_column
from sojourn.operators.joins import lookup_join
from sojourn.operators.unions import union_all

Span = tuple[str, str]


def label_consecutive_runs(
    df: DataFrame, key: Sequence[str], step: ColumnOrName, name: str
) -> DataFrame:
    """Label each key's runs of consecutive steps (gaps and islands). Steps are unique per key."""
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(step))
    return df.withColumn(name, as_column(step) - row_number)


def sessionize(
    df: DataFrame,
    key: Sequence[str],
    *,
    start: Column,
    end: Column,
    gap: int,
    hot: bool = True,
) -> DataFrame:
    """Add ``chain_start`` and ``chain_end``, the bounds of each row's session.

    Within a key, ordered by ``start``, a row opens a new session if it starts more than ``gap``
    after every earlier row has ended. Rows that start in the same time bucket of that width always
    share a session, so hot keys are sessionized per bucket and the result is joined back.
    """
    if not hot:
        return _sessionize_spans(
            df.withColumns({"_first": start, "_last": end}), key, gap
        )
    bucketed = df.withColumn("_slot", start - pmod(start, lit(max(gap, 1))))
    buckets = bucketed.groupBy(*key, "_slot").agg(
        F.min(start).alias("_first"), F.max(end).alias("_last")
    )
    return lookup_join(
        bucketed, _sessionize_spans(buckets, key, gap), [*key, "_slot"]
    ).drop("_slot")


def _sessionize_spans(spans: DataFrame, key: Sequence[str], gap: int) -> DataFrame:
    window = Window.partitionBy(*key).orderBy("_first")
    max_prior_end = F.max("_last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_start = when(
        max_prior_end.isNull() | (col("_first") - max_prior_end > gap), col("_first")
    )
    return (
        spans.withColumn("_opening", session_start)
        .withColumn("chain_start", F.max("_opening").over(window))
        .withColumn(
            "chain_end", F.max("_last").over(Window.partitionBy(*key, "chain_start"))
        )
        .drop("_first", "_last", "_opening")
    )


def count_overlaps(
    df: DataFrame, span: Span, *, key: Sequence[str], name: str, hot: bool = True
) -> DataFrame:
    """Add the number of other rows with the same key that overlap each row by at least a day.

    Rows must be distinct and both span bounds are inclusive. Hot keys are pre-aggregated by span.
    """
    spans = df.select("*", *_span_bounds(span))
    if hot:
        span_key = [*key, "_first", "_last"]
        weighted = spans.groupBy(span_key).agg(count("*").alias("_weight"))
        counted = lookup_join(
            spans, _sweep_overlaps(weighted.repartition(*key), key, name), span_key
        )
    else:
        counted = _sweep_overlaps(spans.withColumn("_weight", lit(1)), key, name)
    return counted.select(*df.columns, (col(name) - 1).alias(name))


def count_overlaps_with(
    df: DataFrame,
    span: Span,
    other_df: DataFrame,
    other_span: Span,
    *,
    key: Sequence[str],
    name: str,
) -> DataFrame:
    """Count the same-key ``other_df`` rows overlapping each row. ``df`` must be distinct."""
    weighted = other_df.groupBy(*key, *_span_bounds(other_span)).agg(
        count("*").alias("_weight")
    )
    query_spans = df.select("*", *_span_bounds(span), lit(0).alias("_weight"))
    counted = _sweep_overlaps(
        union_all([query_spans, weighted]).repartition(*key), key, name
    )
    return counted.filter(col("_weight") == 0).select(*df.columns, name)


def _span_bounds(span: Span) -> list[Column]:
    return [
        col(date_col).alias(name) for date_col, name in zip(span, ("_first", "_last"))
    ]


def _sweep_overlaps(spans: DataFrame, key: Sequence[str], name: str) -> DataFrame:
    """Sum the weight started by each span's last day, minus the weight ended before its first."""
    endpoints = posexplode(array("_first", "_last")).alias("_end", "_day")
    window = _cumulative_window(key, "_day", "_end")
    started_weight = F.sum(col("_weight") * (1 - col("_end"))).over(window)
    ended_weight = F.sum(col("_weight") * col("_end")).over(window)
    return (
        spans.select("*", endpoints)
        .withColumn(
            name, when(col("_end") == 1, started_weight).otherwise(-ended_weight)
        )
        .groupBy(spans.columns)
        .agg(F.sum(name).alias(name))
    )


def sum_open_ranges(
    ranges: DataFrame,
    key: Sequence[str],
    *,
    start: str,
    end: str,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Split each key's timeline into segments in which the set of open ranges is constant.

    A range is open from ``start`` (inclusive) to ``end`` (exclusive). Returns one row per segment
    with an open range: ``first_day`` and ``last_day``, how many ranges are ``open``, how many
    ``opened`` on the first day, and the sum of each of ``amounts`` over the open ranges.
    """

    def build_delta(date_col: str, sign: int) -> Column:
        return struct(
            col(date_col).alias("first_day"),
            lit(max(sign, 0)).alias("opened"),
            lit(sign).alias("open"),
            *((amount * sign).alias(name) for name, amount in amounts.items()),
        )

    cumulative_cols = ["open", *amounts]
    deltas = (
        ranges.select(*key, inline(array(build_delta(start, 1), build_delta(end, -1))))
        .groupBy(*key, "first_day")
        .agg(*(F.sum(name).alias(name) for name in ["opened", *cumulative_cols]))
    )
    next_start = lead("first_day").over(Window.partitionBy(*key).orderBy("first_day"))
    return deltas.withColumns(
        {"last_day": date_sub(next_start, 1)}
        | {
            name: F.sum(name).over(_cumulative_window(key, "first_day"))
            for name in cumulative_cols
        }
    ).filter(col("open") > 0)


def _cumulative_window(key: Sequence[str], *order_by: str) -> WindowSpec:
    window = Window.partitionBy(*key).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
