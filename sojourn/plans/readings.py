"""Shared views of the weather feed and helpers for joining them to stays.

- A *reading* is a row whose id parses as a hotel number and whose date passes strict parsing.
- A hotel's *daily temperature* is the highest finite reading of the day.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_date

from sojourn.functions.columns import with_columns_evaluated_once
from sojourn.functions.dates import strict_date
from sojourn.functions.numbers import is_finite
from sojourn.functions.text import hotel_number
from sojourn.operators.joins import join_days_in_range

HOTEL_DAY_KEYS = ["hotel_id", "weather_day"]


def with_hotel_day(weather: DataFrame) -> DataFrame:
    """Add the parsed ``hotel_id`` and ``weather_day``; each is null if parsing fails."""
    return with_columns_evaluated_once(
        weather, hotel_id=hotel_number("id"), weather_day=strict_date("wthr_date")
    )


def get_hotel_readings(weather: DataFrame, *columns: str) -> DataFrame:
    """Return rows with a valid hotel id and day, including ``temperature`` and ``columns``."""
    return (
        with_hotel_day(weather)
        .filter(col("hotel_id").isNotNull() & col("weather_day").isNotNull())
        .select(*HOTEL_DAY_KEYS, col("avg_tmpr_c").alias("temperature"), *columns)
    )


def get_finite_readings(weather: DataFrame, *columns: str) -> DataFrame:
    """Return the hotel readings whose temperature is not null, NaN or infinite."""
    return get_hotel_readings(weather.filter(is_finite("avg_tmpr_c")), *columns)


def compute_daily_temperatures(weather: DataFrame) -> DataFrame:
    """Return the maximum finite ``temperature`` per hotel and day."""
    readings = get_finite_readings(weather)
    return readings.groupBy(HOTEL_DAY_KEYS).agg(
        F.max("temperature").alias("temperature")
    )


def hotel_day_window() -> WindowSpec:
    """Return a window partitioned by hotel and ordered by day.

    With one row per day, partition size is bounded by the date range.
    """
    return Window.partitionBy("hotel_id").orderBy(unix_date("weather_day"))


def join_stays_to_days(
    stays: DataFrame, daily_weather: DataFrame, *, keep_empty: bool = False
) -> DataFrame:
    """Join each stay to its hotel's ``daily_weather`` rows from check-in to check-out."""
    return join_days_in_range(
        stays,
        daily_weather,
        "hotel_id",
        first="check_in",
        last="check_out",
        day="weather_day",
        keep_empty=keep_empty,
    )
