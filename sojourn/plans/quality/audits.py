"""Audits that show which rows the reports cannot use, and why."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from sojourn.functions.dates import loose_date, strict_date
from sojourn.functions.months import format_year_month, month_text, parse_visit_month
from sojourn.functions.text import hotel_number, is_blank
from sojourn.operators.unions import union_all
from sojourn.plans.reports.trends import (
    aggregate_by_day,
    has_endpoints,
    get_non_null_readings,
    aggregate_by_stay,
    with_trend,
)
from sojourn.plans.stays import get_distinct_extended_stays
from sojourn.sources.feeds import read_feed


def audit_join_keys(bookings: DataFrame, weather: DataFrame) -> DataFrame:
    """Return each hotel's match status, row count per feed and number of distinct raw ids.

    Rows with a null or unparseable join key are grouped under a null hotel with status ``no_key``.
    """
    booking_keys = bookings.select("hotel_id", lit(1).alias("booking_rows"))
    raw_id_counts = weather.groupBy("id").agg(count("*").alias("weather_rows"))
    all_keys = union_all(
        [booking_keys, raw_id_counts.withColumn("hotel_id", hotel_number("id"))]
    )
    key_counts = all_keys.groupBy("hotel_id").agg(
        count("booking_rows").alias("booking_rows"),
        coalesce(F.sum("weather_rows"), lit(0)).alias("weather_rows"),
        count("id").alias("id_spellings"),
    )
    status = (
        when(col("hotel_id").isNull(), "no_key")
        .when(col("weather_rows") == 0, "bookings_only")
        .when(col("booking_rows") == 0, "weather_only")
        .otherwise("both")
    )
    return key_counts.select(
        "hotel_id",
        status.alias("status"),
        "booking_rows",
        "weather_rows",
        "id_spellings",
    )


def audit_date_parsing(bookings: DataFrame, weather: DataFrame) -> DataFrame:
    """Return each distinct date string with its row count and the result of each date parser."""
    raw_dates = union_all(
        [
            bookings.unpivot([], ["srch_ci", "srch_co"], "column_name", "date_text"),
            weather.unpivot([], ["wthr_date"], "column_name", "date_text"),
        ]
    )
    date_counts = raw_dates.groupBy("column_name", "date_text").agg(
        count("*").alias("row_count")
    )
    return date_counts.withColumns(
        {
            "is_blank": is_blank("date_text"),
            "strict_date": strict_date("date_text"),
            "loose_date": loose_date("date_text"),
            "visit_month": month_text(parse_visit_month("date_text")),
        }
    )


def audit_trend_coverage(bookings: DataFrame, weather: DataFrame) -> DataFrame:
    """Count extended stays by check-in month and trend table outcome."""
    daily_stats = aggregate_by_day(get_non_null_readings(weather))
    stays = with_trend(
        aggregate_by_stay(
            get_distinct_extended_stays(bookings), daily_stats, keep_empty=True
        )
    )
    outcome = (
        when(col("days_covered") == 0, "no_weather")
        .when(~has_endpoints(), "no_endpoint")
        .when(col("avg_temperature").isNull(), "mean_overflow")
        .when(col("weather_trend").isNull(), "kept_null_trend")
        .otherwise("kept")
    )
    groups = stays.groupBy(
        format_year_month("check_in").alias("check_in_month"), outcome.alias("outcome")
    )
    return groups.agg(count("*").alias("stays"))


def hotel_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which hotels match between the numeric booking key and the string weather key.

    A hotel that appears in only one feed is excluded from the trend table. There is one row per
    hotel, and the row counts add up to the size of each feed.
    """
    return audit_join_keys(
        read_feed(spark, data_dir, "bookings"),
        read_feed(spark, data_dir, "hotel_weather"),
    )


def date_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the strict, loose and month parsers interpret each date string.

    The three analyses parse dates differently, so a row can count in one and not in another. There
    is one row per date column and distinct value, including null.
    """
    return audit_date_parsing(
        read_feed(spark, data_dir, "bookings"),
        read_feed(spark, data_dir, "hotel_weather"),
    )


def trend_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the extended stays kept in or dropped from the trend table, by month and reason.

    Each stay gets the first outcome that applies: no readings, no reading on its first or last
    day, a mean that overflows the column type, kept with a null trend, or kept.
    """
    return audit_trend_coverage(
        read_feed(spark, data_dir, "bookings"),
        read_feed(spark, data_dir, "hotel_weather"),
    )
