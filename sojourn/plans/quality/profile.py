"""Exact column profiles."""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, length, lit, when

from sojourn.functions.text import is_blank
from sojourn.operators.unions import union_all
from sojourn.sources.feeds import read_raw_feed


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute row, null and distinct counts per column, plus blanks and max length for strings.

    Columns of the same type are unpivoted and counted by value together. Each column is read once,
    no value is cast, and the shuffled rows stay narrow regardless of the table's width.
    """
    columns_by_type = defaultdict(list)
    for name, data_type in df.dtypes:
        columns_by_type[data_type].append(name)
    value_stats = [
        _compute_value_stats(df, columns, dtype == "string")
        for dtype, columns in columns_by_type.items()
    ]
    partial_stats = union_all(
        [_empty_profile(df, columns_by_type["string"]), *value_stats]
    )
    return partial_stats.groupBy("column_name").agg(
        F.sum("rows").alias("row_count"),
        F.sum("nulls").alias("null_count"),
        F.sum("values").alias("distinct_count"),
        F.sum("blanks").alias("blank_count"),
        F.max("length").alias("max_length"),
    )


def _compute_value_stats(
    df: DataFrame, columns: list[str], is_string: bool
) -> DataFrame:
    """Compute partial profile statistics for each distinct value in ``columns``."""
    unpivoted = df.unpivot([], columns, "column_name", "value")
    value_counts = unpivoted.groupBy("column_name", "value").count()
    is_null = col("value").isNull()
    count = col("count")
    string_metrics = [
        when(~is_null & is_blank("value"), count).alias("blanks"),
        length("value").alias("length"),
    ]
    return value_counts.select(
        "column_name",
        count.alias("rows"),
        when(is_null, count).alias("nulls"),
        when(~is_null, 1).alias("values"),
        *(string_metrics if is_string else []),
    )


def _empty_profile(df: DataFrame, texts: list[str]) -> DataFrame:
    """Return zero counts for every column so that an empty table still gets a profile."""
    column_names = df.sparkSession.range(1).select(
        explode(lit(df.columns)).alias("column_name")
    )
    return column_names.withColumns(
        dict.fromkeys(["rows", "nulls", "values"], lit(0))
        | {
            "blanks": when(col("column_name").isin(texts), 0),
            "length": lit(None).cast("int"),
        }
    )


def profile_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the raw bookings and weather feeds.

    The feeds declare no keys or constraints, so run this check before relying on a load.
    Returns one row per column, with exact counts.
    """
    profiles = {
        feed: profile_columns(read_raw_feed(spark, data_dir, feed))
        for feed in ("bookings", "hotel_weather")
    }
    return union_all(
        profile.select(lit(feed).alias("table_name"), "*")
        for feed, profile in profiles.items()
    )
