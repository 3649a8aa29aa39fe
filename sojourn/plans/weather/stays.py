"""Temperature readings and metrics for individual stays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, regr_slope

from sojourn.operators.joins import join_as_of, force_shuffle_join
from sojourn.plans.readings import (
    HOTEL_DAY_KEYS,
    compute_daily_temperatures,
    join_stays_to_days,
    get_hotel_readings,
)
from sojourn.plans.reports.trends import ENDPOINT_COLUMNS, get_non_null_readings
from sojourn.plans.stays import (
    STAY_KEYS,
    filter_valid_bookings,
    get_distinct_extended_stays,
    raw_stay_columns,
    get_valid_stays,
)
from sojourn.sources.feeds import read_feed


def join_readings_to_stays(bookings_df: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Join each extended stay to all raw readings within its date range."""
    return join_stays_to_days(
        get_distinct_extended_stays(bookings_df), get_hotel_readings(weather_df)
    ).select(
        *raw_stay_columns(),
        col("weather_day").cast("string").alias("wthr_date"),
        datediff("weather_day", "check_in").alias("day_number"),
        col("temperature").alias("avg_tmpr_c"),
    )


def get_endpoint_temperatures(
    bookings_df: DataFrame, weather_df: DataFrame
) -> DataFrame:
    """Return each distinct stay's maximum check-in and check-out readings, or null if missing."""
    stays_df = (
        filter_valid_bookings(bookings_df, 0)
        .groupBy(STAY_KEYS)
        .agg(count("*").alias("booking_rows"))
    )
    daily_max_df = (
        get_non_null_readings(weather_df)
        .groupBy(HOTEL_DAY_KEYS)
        .agg(F.max("temperature"))
    )
    for date_col in ("check_in", "check_out"):
        endpoint_df = daily_max_df.toDF("hotel_id", date_col, f"{date_col}_temperature")
        stays_df = stays_df.join(
            force_shuffle_join(endpoint_df), ["hotel_id", date_col], "left"
        )
    return stays_df.select(*raw_stay_columns(), "booking_rows", *ENDPOINT_COLUMNS)


def get_arrival_temperatures(
    bookings_df: DataFrame, weather_df: DataFrame, look_back: int = 7
) -> DataFrame:
    """Join valid stays to the latest temperature as of check-in, within ``look_back`` days."""
    return join_as_of(
        get_valid_stays(bookings_df),
        compute_daily_temperatures(weather_df),
        "hotel_id",
        on="check_in",
        day="weather_day",
        look_back=look_back,
    ).select("booking_id", "hotel_id", "check_in", "weather_day", "temperature")


def compute_temperature_slopes(
    bookings_df: DataFrame, weather_df: DataFrame
) -> DataFrame:
    """Compute the least-squares slope of each extended stay with two or more daily temperatures."""
    day_number = datediff("weather_day", "check_in")
    return (
        join_stays_to_days(
            get_distinct_extended_stays(bookings_df),
            compute_daily_temperatures(weather_df),
        )
        .groupBy(STAY_KEYS)
        .agg(
            count("*").cast("int").alias("days_covered"),
            regr_slope("temperature", day_number).alias("slope"),
        )
        .filter(col("days_covered") >= 2)
        .select(*raw_stay_columns(), "days_covered", "slope")
    )


def stay_weather_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every weather reading within each extended stay, as a drill-down of the trend table.

    Readings are returned as is, including duplicates, nulls and NaN, from the check-in date
    (day 0) through the check-out date.
    """
    return join_readings_to_stays(
        read_feed(spark, data_dir, "bookings"),
        read_feed(spark, data_dir, "hotel_weather"),
    )


def stay_endpoint_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the check-in and check-out temperatures of every stay, regardless of length.

    There is one row per hotel and pair of strictly parsed, non-reversed dates, with its booking
    row count. If a date has no reading, the stay is kept with a null temperature.
    """
    return get_endpoint_temperatures(
        read_feed(spark, data_dir, "bookings"),
        read_feed(spark, data_dir, "hotel_weather"),
    )


def check_in_temperature_as_of(
    spark: SparkSession, data_dir: str, *, look_back: int = 7
) -> DataFrame:
    """Return the latest temperature at each booking's hotel as of check-in.

    This forward-fills missing days without using future data. Every valid stay is returned, with
    nulls if its hotel has no temperature on check-in or in the preceding ``look_back`` days.
    """
    bookings_df = read_feed(spark, data_dir, "bookings")
    return get_arrival_temperatures(
        bookings_df, read_feed(spark, data_dir, "hotel_weather"), look_back
    )


def stay_temperature_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each extended stay's temperature trend by linear regression over all its days.

    The slope is in degrees per day and warming is positive. Any two daily temperatures are enough,
    so a missing or anomalous endpoint does not determine the result.
    """
    return compute_temperature_slopes(
        read_feed(spark, data_dir, "bookings"),
        read_feed(spark, data_dir, "hotel_weather"),
    )
