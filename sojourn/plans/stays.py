"""Views of the bookings feed shared across jobs.

- A *valid stay* is a deduplicated booking with a hotel and strictly parsed dates at least a night
  apart.
- An *extended stay* is a hotel and a pair of strictly parsed dates more than a week apart, counted
  once however many bookings share them.
- A *visit* is a bookings row, duplicates included, in each month from check-in to check-out.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, date_sub, datediff, explode

from sojourn.functions.columns import ColumnOrName, with_columns_evaluated_once
from sojourn.functions.dates import strict_date
from sojourn.functions.months import month_range, parse_visit_month
from sojourn.operators.skew import Plan, find_hot_keys, split_hot_keys

# A stay is extended when it lasts more nights than this.
EXTENDED_NIGHTS = 7
STAY_KEYS = ["hotel_id", "check_in", "check_out"]
NIGHT_RANGE_COLUMNS = ("check_in", "last_night")


def stay_nights() -> Column:
    """Return the length of a stay in nights."""
    return datediff("check_out", "check_in")


def with_last_night(stays: DataFrame) -> DataFrame:
    """Replace ``check_out`` with ``last_night``, the last date on which a room is occupied."""
    return stays.withColumn("last_night", date_sub("check_out", 1)).drop("check_out")


def raw_stay_columns() -> list[Column]:
    """Return a stay's hotel and date columns with the feed's names and types."""
    return [
        col("hotel_id"),
        col("check_in").cast("string").alias("srch_ci"),
        col("check_out").cast("string").alias("srch_co"),
    ]


def drop_null_hotel_ids(bookings: DataFrame) -> DataFrame:
    """Drop rows with a null ``hotel_id``."""
    return bookings.filter(col("hotel_id").isNotNull())


def filter_valid_bookings(bookings: DataFrame, min_nights: int) -> DataFrame:
    """Keep rows with a hotel and strictly parsed dates at least ``min_nights`` apart."""
    parsed = with_columns_evaluated_once(
        drop_null_hotel_ids(bookings),
        check_in=strict_date("srch_ci"),
        check_out=strict_date("srch_co"),
    )
    return parsed.filter(stay_nights() >= min_nights)


def deduplicate_bookings(records: DataFrame, bookings: DataFrame) -> DataFrame:
    """Deduplicate ``records`` by ``booking_id``; they must derive row by row from ``bookings``."""

    def deduplicate(df: DataFrame, _is_hot: bool) -> DataFrame:
        return df.dropDuplicates(["booking_id"])

    hot_keys = find_hot_keys(bookings, "booking_id")
    return split_hot_keys(
        records, "booking_id", hot_keys, deduplicate, bookings.count()
    )


def get_valid_stays(bookings: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return one row per booking of at least one night: its id, hotel, dates and ``columns``."""
    valid_bookings = filter_valid_bookings(bookings, 1).select(
        "booking_id", *STAY_KEYS, *columns
    )
    return deduplicate_bookings(valid_bookings, bookings)


def transform_stays_by_key(
    bookings: DataFrame, key: str, plan: Plan, *columns: ColumnOrName
) -> DataFrame:
    """Run ``plan`` on the valid stays, processing the hot values of ``key`` separately.

    Stays are valid as in :func:`get_valid_stays`. For keys that are not hot, a single shuffle
    both deduplicates the stays and co-locates them by key.
    """
    valid_bookings = filter_valid_bookings(bookings, 1).select(
        "booking_id", *STAY_KEYS, *columns
    )

    def deduplicate_and_apply(df: DataFrame, is_hot: bool) -> DataFrame:
        return plan(df.distinct(), is_hot)

    return split_hot_keys(
        valid_bookings,
        key,
        find_hot_keys(bookings, key),
        deduplicate_and_apply,
        bookings.count(),
    )


def get_distinct_extended_stays(
    bookings: DataFrame, longer_than: int = EXTENDED_NIGHTS
) -> DataFrame:
    """Return the distinct hotel, check-in and check-out combinations of extended stays."""
    return filter_valid_bookings(bookings, longer_than + 1).select(STAY_KEYS).distinct()


def with_visit_span(bookings: DataFrame) -> DataFrame:
    """Add the month numbers ``first_month`` and ``last_month``; null for unparseable dates."""
    return with_columns_evaluated_once(
        bookings,
        first_month=parse_visit_month("srch_ci"),
        last_month=parse_visit_month("srch_co"),
    )


def explode_visit_months(bookings: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Explode each row into one per ``month`` number it spans, with its hotel and ``columns``."""
    month = explode(month_range("first_month", "last_month")).alias("month")
    return with_visit_span(bookings).select("hotel_id", *columns, month)


def count_monthly_visits(bookings: DataFrame) -> DataFrame:
    """Compute ``visit_count`` per hotel and ``month`` number, including duplicate rows."""
    visits = explode_visit_months(bookings)
    return visits.groupBy("hotel_id", "month").agg(count("*").alias("visit_count"))


def visit_rank_order() -> list[Column]:
    """Return the sort keys for hotels within a month: visit count descending, then hotel id."""
    return [-col("visit_count"), col("hotel_id")]
