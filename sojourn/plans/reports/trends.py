"""Mean temperature and first-to-last-day temperature trend for extended stays.

Both feeds are reduced before the join: bookings to distinct stays, and readings to aggregates per
hotel and day. This limits skew: even for a hotel with a third of all bookings, the join input is
bounded by its distinct dates.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from sojourn.functions.columns import with_columns_evaluated_once
from sojourn.functions.dates import loose_date
from sojourn.functions.numbers import narrow_decimal, stable_mean
from sojourn.plans.readings import (
    HOTEL_DAY_KEYS,
    join_stays_to_days,
    get_finite_readings,
    get_hotel_readings,
)
from sojourn.plans.stays import (
    EXTENDED_NIGHTS,
    STAY_KEYS,
    get_distinct_extended_stays,
    stay_nights,
    raw_stay_columns,
)
from sojourn.sources.feeds import read_feed
from sojourn.sources.warehouse import Warehouse

TREND_TABLE = "hotel_weather_and_trend"
ENDPOINT_COLUMNS = ["check_in_temperature", "check_out_temperature"]
FULL_RANGE_COLUMNS = [
    "avg_temperature",
    "temperature_change",
    *ENDPOINT_COLUMNS,
    "days_covered",
]


def get_non_null_readings(weather: DataFrame) -> DataFrame:
    """Return the hotel readings with a non-null temperature, including NaN."""
    return get_hotel_readings(weather.filter(col("avg_tmpr_c").isNotNull()))


def aggregate_by_day(readings: DataFrame, *keys: str) -> DataFrame:
    """Compute the sum, count and maximum of temperatures per hotel, day and ``keys``."""
    return readings.groupBy(*HOTEL_DAY_KEYS, *keys).agg(
        F.sum("temperature").alias("total"),
        F.count("temperature").alias("readings"),
        F.max("temperature").alias("highest"),
    )


def aggregate_by_stay(
    stays: DataFrame, daily_totals: DataFrame, *, keep_empty: bool = False
) -> DataFrame:
    """Roll up :func:`aggregate_by_day` per stay, with the check-in and check-out temperatures."""

    def max_temperature_on(date_column: str) -> Column:
        return F.max(when(col("weather_day") == col(date_column), col("highest")))

    return (
        join_stays_to_days(stays, daily_totals, keep_empty=keep_empty)
        .groupBy(STAY_KEYS)
        .agg(
            F.sum("total").alias("total"),
            F.sum("readings").alias("readings"),
            F.count("weather_day").cast("int").alias("days_covered"),
            max_temperature_on("check_in").alias("check_in_temperature"),
            max_temperature_on("check_out").alias("check_out_temperature"),
        )
    )


def with_trend(totals: DataFrame, precision: int = 3) -> DataFrame:
    """Add ``avg_temperature`` and ``weather_trend`` to the output of :func:`aggregate_by_stay`.

    The trend is check-in minus check-out, so cooling is positive. Both are decimals with scale 2
    and the given ``precision``, and are null on overflow: by default, beyond 9.99 degrees.
    """
    temperature_drop = col("check_in_temperature") - col("check_out_temperature")
    return with_columns_evaluated_once(
        totals,
        avg_temperature=narrow_decimal(stable_mean("total", "readings"), precision),
        weather_trend=narrow_decimal(temperature_drop, precision),
    )


def select_trend_columns(totals: DataFrame, precision: int = 3) -> DataFrame:
    """Project every stay from :func:`aggregate_by_stay` to the trend table schema."""
    trends = with_trend(totals, precision)
    return trends.select(
        *raw_stay_columns(), "avg_temperature", "weather_trend", *ENDPOINT_COLUMNS
    )


def has_endpoints() -> Column:
    """Check whether a stay has both a check-in and a check-out temperature."""
    return (
        col("check_in_temperature").isNotNull()
        & col("check_out_temperature").isNotNull()
    )


def is_reportable() -> Column:
    """Check whether a stay belongs in the trend table; an overflowed (null) trend is allowed."""
    return has_endpoints() & col("avg_temperature").isNotNull()


def compute_stay_trends(
    bookings: DataFrame,
    weather: DataFrame,
    *,
    longer_than: int = EXTENDED_NIGHTS,
    precision: int = 3,
) -> DataFrame:
    """Compute the rows of the trend table."""
    stays = get_distinct_extended_stays(bookings, longer_than)
    totals = aggregate_by_stay(stays, aggregate_by_day(get_non_null_readings(weather)))
    return select_trend_columns(totals, precision).filter(is_reportable())


def compute_full_range_trends(stays: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute ``FULL_RANGE_COLUMNS`` for distinct stays with a finite reading at both endpoints.

    Nothing is rounded, and the change is check-out minus check-in, so warming is positive.
    """
    metrics = {
        "avg_temperature": col("total") / col("readings"),
        "temperature_change": col("check_out_temperature")
        - col("check_in_temperature"),
    }
    totals = aggregate_by_stay(stays, aggregate_by_day(get_finite_readings(weather)))
    return (
        totals.filter(has_endpoints())
        .withColumns(metrics)
        .select(*STAY_KEYS, *FULL_RANGE_COLUMNS)
    )


def filter_extended_stays_lenient(
    bookings: DataFrame, longer_than: int = EXTENDED_NIGHTS
) -> DataFrame:
    """Parse dates leniently and keep rows over ``longer_than`` nights, including duplicates."""
    parsed = with_columns_evaluated_once(
        bookings.select("booking_id", "hotel_id", "srch_ci", "srch_co"),
        check_in=loose_date("srch_ci"),
        check_out=loose_date("srch_co"),
    )
    return parsed.withColumn("nights", stay_nights()).filter(
        col("nights") > longer_than
    )


def store_stay_trends(
    warehouse: Warehouse, bookings: DataFrame, weather: DataFrame
) -> DataFrame:
    """Overwrite the table ``hotel_weather_and_trend`` and read it back."""
    return warehouse.overwrite(TREND_TABLE, compute_stay_trends(bookings, weather))


def preview(trends: DataFrame, count: int = 20) -> DataFrame:
    """Return the first ``count`` rows of a trend table in a deterministic order."""
    return trends.orderBy("hotel_id", "srch_ci", "srch_co").limit(count)


def extended_stay_trend_table(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build and store the mean temperature and weather trend of every extended stay.

    The table ``hotel_weather_and_trend`` requires a reading on both the first and the last day of
    a stay, and uses each day's maximum. All readings are weighted equally in the mean. Mean and
    trend are limited to +/-9.99 degrees: a stay whose mean overflows is dropped, and a trend that
    overflows is null.
    """
    return store_stay_trends(
        warehouse or Warehouse.temporary(spark),
        read_feed(spark, data_dir, "bookings"),
        read_feed(spark, data_dir, "hotel_weather"),
    )


def extended_stay_preview(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    count: int = 20,
) -> DataFrame:
    """Show the first rows of the stored trend table.

    Rows are ordered by hotel and dates, so the preview is deterministic.
    """
    return preview(extended_stay_trend_table(spark, data_dir, warehouse), count)


def extended_stay_trend_full_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unrounded mean and temperature change of extended stays, with no range limit.

    Unlike the trend table, this keeps stays whose mean is ten degrees or more in magnitude.
    """
    stays = get_distinct_extended_stays(read_feed(spark, data_dir, "bookings"))
    trends = compute_full_range_trends(
        stays, read_feed(spark, data_dir, "hotel_weather")
    )
    return trends.select(*raw_stay_columns(), *FULL_RANGE_COLUMNS)


def extended_stays(
    spark: SparkSession, data_dir: str, *, longer_than: int = EXTENDED_NIGHTS
) -> DataFrame:
    """Select the booking rows that last more than a week, parsing dates leniently.

    Duplicates and rows with a null hotel id are kept. The parsed dates and the number of
    ``nights`` are added as columns.
    """
    return filter_extended_stays_lenient(
        read_feed(spark, data_dir, "bookings"), longer_than
    )
