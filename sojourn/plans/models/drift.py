"""Measure feature drift between new bookings and the training data."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from sojourn.functions.dates import utc_day
from sojourn.functions.months import month_number, month_text
from sojourn.functions.numbers import is_finite
from sojourn.operators.ordering import deduplicate, running_total
from sojourn.plans.models.features import TRAINING_CUTOFF, is_booked_before
from sojourn.sources.feeds import read_feed
from sojourn.sources.scratch import materialize

CATEGORICAL_FEATURES = [
    "channel",
    "user_country",
    "is_mobile",
    "is_package",
    "hotel_id",
]
NUMERIC_FEATURES = [
    "distance_km",
    "srch_adults_cnt",
    "srch_children_cnt",
    "srch_rm_cnt",
]
FEATURE_MONTH_KEYS = ["feature", "month"]


def count_feature_values(bookings: DataFrame, cutoff: datetime) -> DataFrame:
    """Count bookings by ``feature``, ``month`` and value (``category`` or ``amount``).

    Baseline rows have a null month. Non-finite amounts become null, with a ``count`` of 0.
    """
    booking_features = bookings.select(
        "booking_id", "booked_at", *CATEGORICAL_FEATURES, *NUMERIC_FEATURES
    )
    month = when(~is_booked_before(cutoff), month_number(utc_day("booked_at")))

    def to_feature_struct(name: str) -> Column:
        category = col(name) if name in CATEGORICAL_FEATURES else lit(None)
        amount = (
            when(is_finite(name), col(name)) if name in NUMERIC_FEATURES else lit(None)
        )
        return struct(
            lit(name).alias("feature"),
            category.cast("string").alias("category"),
            amount.cast("double").alias("amount"),
        )

    is_valid_value = (
        col("feature").isin(CATEGORICAL_FEATURES) | col("amount").isNotNull()
    )
    return (
        deduplicate(booking_features.dropna(subset="booked_at"), "booking_id")
        .select(
            month.alias("month"),
            inline(
                array(*map(to_feature_struct, CATEGORICAL_FEATURES + NUMERIC_FEATURES))
            ),
        )
        .groupBy(*FEATURE_MONTH_KEYS, "category", "amount")
        .agg(count_if(is_valid_value).alias("count"))
    )


def compute_feature_drift(value_counts: DataFrame) -> DataFrame:
    """Compute monthly drift from :func:`count_feature_values` output, scanning it multiple times.

    Both metrics are evaluated only at values present in the month, so the baseline is never
    replicated per month. Total variation distance equals the sum of positive share differences,
    and the largest gap between two CDFs occurs at or just below a step of either one.
    """
    count = col("count")
    baseline_count = when(col("month").isNull(), count).otherwise(0)
    totals = materialize(
        value_counts.groupBy(FEATURE_MONTH_KEYS)
        .agg(F.sum(count).alias("count"))
        .withColumn(
            "baseline_values", F.sum(baseline_count).over(Window.partitionBy("feature"))
        )
        .withColumnRenamed("count", "month_values")
        .dropna(subset="month")
    )
    value_window = Window.partitionBy("feature", "category", "amount")
    with_baseline = value_counts.withColumn(
        "baseline", F.sum(baseline_count).over(value_window)
    )
    cumulative_counts = running_total(
        with_baseline.dropna(subset="amount"),
        ["feature"],
        ["amount"],
        baseline_count,
        "baseline_up_to",
    ).dropna(subset="month")
    cumulative_counts = running_total(
        cumulative_counts, FEATURE_MONTH_KEYS, ["amount"], count, "up_to"
    )

    def share_difference(current: Column, baseline: Column) -> Column:
        return try_divide(current, "month_values") - try_divide(
            baseline, "baseline_values"
        )

    pmf_diff = share_difference(count, col("baseline"))
    cdf_diff = share_difference(col("up_to"), col("baseline_up_to"))
    total_variation = F.sum((pmf_diff + F.abs(pmf_diff)) / 2)
    ks_distance = F.max(greatest(F.abs(cdf_diff), F.abs(cdf_diff - pmf_diff)))
    # The totals have one row per feature and month, so they are safe to broadcast.
    drift_scores = (
        with_baseline.filter(col("feature").isin(CATEGORICAL_FEATURES))
        .unionByName(cumulative_counts, allowMissingColumns=True)
        .join(broadcast(totals), FEATURE_MONTH_KEYS)
        .groupBy(FEATURE_MONTH_KEYS)
        .agg(coalesce(ks_distance, total_variation).alias("drift"))
    )
    return totals.join(drift_scores, FEATURE_MONTH_KEYS, "left").select(
        month_text("month").alias("booking_month"),
        *("feature", "month_values", "baseline_values", "drift"),
    )


def monitor_booking_drift(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Compare each month's bookings with those before ``cutoff`` to show when to retrain.

    ``drift`` ranges from 0 (identical distributions) to 1 (no overlap). It is the total variation
    distance for categorical features, with null as a category, and the Kolmogorov-Smirnov distance
    for finite numeric values. Both are exact, and null if either sample is empty.
    """
    return compute_feature_drift(
        materialize(
            count_feature_values(read_feed(spark, data_dir, "bookings"), cutoff)
        )
    )
