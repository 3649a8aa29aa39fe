"""Booking version history and point-in-time queries."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    lead,
    lit,
    trunc,
    when,
)

from sojourn.functions.dates import strict_date, utc_day
from sojourn.functions.months import format_year_month
from sojourn.operators.joins import force_shuffle_join
from sojourn.operators.ordering import deduplicate, latest_per_key, number_rows
from sojourn.operators.skew import find_hot_keys, split_hot_keys
from sojourn.operators.unions import union_all
from sojourn.plans.changes.bookings import BOOKED_STAY, is_cancel
from sojourn.plans.reports.visits import (
    busiest_hotels,
    select_rank_columns,
    rank_top_hotels,
)
from sojourn.plans.stays import deduplicate_bookings, count_monthly_visits
from sojourn.sources.feeds import read_feed
from sojourn.sources.warehouse import Warehouse

DAYS_BEFORE = (90, 30, 0)
YEAR_END = datetime(2024, 1, 1, tzinfo=UTC)


def union_version_feeds(bookings: DataFrame, changes: DataFrame) -> DataFrame:
    """Union bookings and changes into booking versions, each with a ``valid_from`` timestamp."""
    originals = bookings.withColumns(
        {"cancelled": lit(False), "valid_from": col("booked_at")}
    )
    amended = changes.withColumns(
        {"cancelled": is_cancel(), "valid_from": col("changed_at")}
    )
    return union_all([originals, amended]).select(
        "booking_id", "change_id", *BOOKED_STAY, "cancelled", "valid_from"
    )


def build_booking_history(bookings: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of booking versions and their validity periods.

    The original booking is always the first version, regardless of its timestamp.
    """
    versions = union_version_feeds(bookings, changes)
    order = [col("change_id").isNotNull(), "valid_from", "change_id"]

    def number_versions(df: DataFrame, hot: bool) -> DataFrame:
        lead_columns = {"valid_to": "valid_from"}
        return number_rows(
            df.distinct(),
            ["booking_id"],
            order,
            "version_no",
            following=lead_columns,
            hot=hot,
        )

    hot_keys = find_hot_keys(versions, "booking_id")
    return split_hot_keys(
        versions, "booking_id", hot_keys, number_versions, versions.count()
    ).select(
        "booking_id",
        col("version_no").cast("int"),
        "change_id",
        *BOOKED_STAY,
        "cancelled",
        "valid_from",
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def bookings_as_of(
    bookings: DataFrame, changes: DataFrame, instant: datetime
) -> DataFrame:
    """Return deduplicated active bookings, using only records timestamped before ``instant``.

    A booking with a null ``booked_at`` is treated as having always existed.
    """
    prior_changes = changes.filter(col("changed_at") < lit(instant))
    latest_changes = latest_per_key(
        prior_changes, ["booking_id"], ["changed_at", "change_id"]
    )
    is_booked_later = (col("booked_at") >= lit(instant)).eqNullSafe(True)
    prior_bookings = bookings.filter(~is_booked_later).select(
        "booking_id", *BOOKED_STAY
    )
    unchanged = deduplicate(prior_bookings, "booking_id").join(
        latest_changes, "booking_id", "left_anti"
    )
    return unchanged.unionByName(
        latest_changes.filter(~is_cancel()).select(unchanged.columns)
    )


def count_on_the_books(
    bookings: DataFrame, changes: DataFrame, days_before: Sequence[int] = DAYS_BEFORE
) -> DataFrame:
    """Count booked arrivals per hotel and month, as of each cutoff before the month starts."""
    cutoff = date_sub("month", "days_before")
    is_valid_at_cutoff = (col("stamped") < cutoff) & coalesce(
        col("superseded") >= cutoff, lit(True)
    )
    return (
        _end_of_day_states(bookings, changes)
        .filter(col("hotel_id").isNotNull() & col("month").isNotNull())
        .withColumn("days_before", explode(lit(sorted(set(days_before)))))
        .filter(is_valid_at_cutoff)
        .groupBy("hotel_id", "month", "days_before")
        .agg(F.count("*").alias("on_the_books"))
        .withColumn("month", format_year_month("month"))
        .withColumnRenamed("month", "check_in_month")
    )


def _end_of_day_states(bookings: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each booking's hotel and check-in ``month``, valid from ``stamped`` to ``superseded``.

    Cutoffs are at midnight, so only the last change of each day matters. Keeping only that change
    limits a booking's window partition to one row per day, however often it changed.
    """
    month = trunc(strict_date("srch_ci"), "month")
    dated_changes = changes.select(
        "booking_id",
        "changed_at",
        "change_id",
        "hotel_id",
        when(~is_cancel(), month).alias("month"),
        utc_day("changed_at").alias("stamped"),
    )
    next_change_date = lead("stamped").over(
        Window.partitionBy("booking_id").orderBy("stamped")
    )
    daily_changes = latest_per_key(
        dated_changes, ["booking_id", "stamped"], ["changed_at", "change_id"]
    )
    first_change = dated_changes.groupBy("booking_id").agg(
        F.min("stamped").alias("superseded")
    )
    dated_bookings = bookings.select(
        "booking_id",
        "hotel_id",
        month.alias("month"),
        utc_day("booked_at").alias("stamped"),
    )
    deduplicated = deduplicate_bookings(dated_bookings, bookings)
    originals = deduplicated.join(
        force_shuffle_join(first_change), "booking_id", "left"
    )
    return union_all(
        [originals, daily_changes.withColumn("superseded", next_change_date)]
    )


def booking_version_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store every version of every booking, so that past reports can be reproduced.

    In ``booking_history``, each version is valid from its timestamp until the next version's.
    Each booking has exactly one current version, which may be a cancellation.
    """
    versions = build_booking_history(
        read_feed(spark, data_dir, "bookings"),
        read_feed(spark, data_dir, "booking_changes"),
    )
    return (warehouse or Warehouse.temporary(spark)).overwrite(
        "booking_history", versions
    )


def booking_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each hotel's on-the-books arrivals 90, 30 and 0 days before each month starts.

    Each count uses only records timestamped before 00:00 UTC on the cutoff date, so it reflects
    the advance bookings known to the hotel at that time. Cancelled bookings are excluded.
    """
    return count_on_the_books(
        read_feed(spark, data_dir, "bookings"),
        read_feed(spark, data_dir, "booking_changes"),
    )


def busiest_hotels_as_of(
    spark: SparkSession, data_dir: str, *, instant: datetime = YEAR_END, count: int = 10
) -> DataFrame:
    """Return each month's busiest hotels based on the bookings active as of ``instant``.

    This reproduces the top ranks of ``current_visit_ranks`` (written by ``refresh_visit_ranks``)
    for auditing, ignoring later bookings, amendments and cancellations. The main run's report
    differs because it counts duplicate bookings and does not apply changes.
    """
    bookings = read_feed(spark, data_dir, "bookings")
    active_bookings = bookings_as_of(
        bookings, read_feed(spark, data_dir, "booking_changes"), instant
    )
    return busiest_hotels(
        select_rank_columns(
            rank_top_hotels(count_monthly_visits(active_bookings), count)
        ),
        count,
    )
