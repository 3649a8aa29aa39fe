"""Track changes to hotel names and addresses over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, struct

from sojourn.functions.columns import with_columns_evaluated_once
from sojourn.functions.text import match_key
from sojourn.plans.readings import HOTEL_DAY_KEYS, hotel_day_window, get_hotel_readings
from sojourn.sources.feeds import read_feed

LISTING_COLUMNS = ["name", "address"]


def get_daily_listings(weather: DataFrame) -> DataFrame:
    """Return the most frequent name and address per hotel-day, breaking ties by sort order."""
    readings = get_hotel_readings(weather, *LISTING_COLUMNS)
    normalized = with_columns_evaluated_once(
        readings, **{f"_{column}": match_key(column) for column in LISTING_COLUMNS}
    )
    return (
        normalized.select(
            *HOTEL_DAY_KEYS,
            *(col(f"_{column}").alias(column) for column in LISTING_COLUMNS),
        )
        .dropna()
        .groupBy(*HOTEL_DAY_KEYS, *LISTING_COLUMNS)
        .count()
        .groupBy(HOTEL_DAY_KEYS)
        .agg(F.min(struct(-col("count"), *LISTING_COLUMNS)).alias("winner"))
        .select(*HOTEL_DAY_KEYS, "winner.name", "winner.address")
    )


def build_listing_history(daily_listings: DataFrame) -> DataFrame:
    """Collapse consecutive equal listings from :func:`get_daily_listings` into numbered periods."""
    listing = struct(*LISTING_COLUMNS)
    return (
        daily_listings.withColumn(
            "renamed", ~listing.eqNullSafe(lag(listing).over(hotel_day_window()))
        )
        .withColumn(
            "period_no", count_if("renamed").over(hotel_day_window()).cast("int")
        )
        .groupBy("hotel_id", "period_no", *LISTING_COLUMNS)
        .agg(
            F.min("weather_day").alias("first_day"),
            F.max("weather_day").alias("last_day"),
            count("*").alias("day_count"),
        )
    )


def hotel_listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each hotel's name and address history from the daily readings.

    A hotel with several periods was renamed or moved, which splits its rows in the temperature
    report. Missing days and changes in case, spacing or Unicode form do not start a new period.
    """
    return build_listing_history(
        get_daily_listings(read_feed(spark, data_dir, "hotel_weather"))
    )
