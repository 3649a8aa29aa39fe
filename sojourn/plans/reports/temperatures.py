"""Compute monthly temperature extremes per hotel and report the widest ranges."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, month, year

from sojourn.functions.columns import with_columns_evaluated_once
from sojourn.functions.dates import loose_date
from sojourn.sources.feeds import read_feed
from sojourn.sources.warehouse import Warehouse

TEMPERATURE_TABLE = "hotel_weather_temp"
LISTING_MONTH_KEYS = ["id", "name", "address", "year", "month"]


def with_year_month(weather: DataFrame) -> DataFrame:
    """Add ``year`` and ``month`` from the loosely parsed date; both are null if parsing fails."""
    parsed = with_columns_evaluated_once(weather, _day=loose_date("wthr_date"))
    return parsed.withColumns({"year": year("_day"), "month": month("_day")}).drop(
        "_day"
    )


def compute_monthly_extremes(weather: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the maximum and minimum temperature, plus ``extra_aggs``, per listing and month.

    A listing is a raw id, name and address. Rows with an unparseable date are grouped under a null
    year and month, so no reading is dropped.
    """
    by_listing_month = with_year_month(weather).groupBy(LISTING_MONTH_KEYS)
    return by_listing_month.agg(
        F.max("avg_tmpr_c").alias("max_temp"),
        F.min("avg_tmpr_c").alias("min_temp"),
        *extra_aggs
    )


def max_diff() -> Column:
    """Return the absolute difference between ``max_temp`` and ``min_temp``."""
    return F.abs(col("max_temp") - col("min_temp")).alias("max_diff")


def widest_ranges(extremes: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` hotel-months by temperature range, with deterministic tie-breaks."""
    ranges = extremes.select(*LISTING_MONTH_KEYS, max_diff(), "max_temp", "min_temp")
    return ranges.orderBy(
        desc("max_diff"), "id", "year", "month", "name", "address"
    ).limit(count)


def store_monthly_extremes(warehouse: Warehouse, weather: DataFrame) -> DataFrame:
    """Overwrite the ``hotel_weather_temp`` table and read it back."""
    return warehouse.overwrite(TEMPERATURE_TABLE, compute_monthly_extremes(weather))


def monthly_temperature_table(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build and store each hotel's highest and lowest temperature per month.

    The ``hotel_weather_temp`` table has one row per listing, year and month. Dates are parsed
    loosely. Null temperatures are ignored, and NaN compares greater than any number.
    """
    weather = read_feed(spark, data_dir, "hotel_weather")
    return store_monthly_extremes(warehouse or Warehouse.temporary(spark), weather)


def top_temperature_ranges(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    count: int = 10
) -> DataFrame:
    """Report the hotel-months with the widest temperature range, from the stored table.

    Rows are ranked across all months, widest first, so a hotel may appear more than once. NaN
    ranges sort first and nulls last.
    """
    return widest_ranges(monthly_temperature_table(spark, data_dir, warehouse), count)
