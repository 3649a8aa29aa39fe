"""Detect outlier temperature readings and classify their likely cause."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    floor,
    get,
    greatest,
    size,
    sort_array,
    when,
)

from sojourn.operators.joins import lookup_join
from sojourn.plans.readings import HOTEL_DAY_KEYS, hotel_day_window, get_finite_readings
from sojourn.sources.feeds import read_feed
from sojourn.sources.scratch import materialize_with_count

# Each day is compared with a centred rolling window, if enough days in it have a temperature.
WINDOW_RADIUS_DAYS = 3
MIN_WINDOW_DAYS = 3
# An outlier is classed as Fahrenheit if its Celsius conversion is this close to the rolling median.
FAHRENHEIT_TOLERANCE = 6.0


def find_outlier_days(
    readings: DataFrame, degrees: float, days_around: int
) -> DataFrame:
    """Return hotel-days with a reading at least ``degrees`` from the ``typical`` temperature.

    ``typical`` is the rolling lower median of the daily maxima, so it is robust to one outlier.
    """
    daily_extremes = readings.groupBy(HOTEL_DAY_KEYS).agg(
        F.max("temperature").alias("highest"), F.min("temperature").alias("lowest")
    )
    window_values = collect_list("highest").over(
        hotel_day_window().rangeBetween(-days_around, days_around)
    )
    median_index = floor((size("week") - 1) / 2).cast("int")
    max_deviation = greatest(
        col("highest") - col("typical"), col("typical") - col("lowest")
    )
    return (
        daily_extremes.withColumn("week", window_values)
        .withColumn("typical", get(sort_array("week"), median_index))
        .filter((size("week") >= MIN_WINDOW_DAYS) & (max_deviation >= degrees))
        .select(*HOTEL_DAY_KEYS, "typical")
    )


def detect_faulty_readings(
    weather: DataFrame, degrees: float = 15.0, days_around: int = WINDOW_RADIUS_DAYS
) -> DataFrame:
    """Return each distinct outlier per hotel-day, with its ``fault`` and any ``repaired`` value.

    Duplicates are aggregated before the join. The outlier days are usually small enough to
    broadcast, in which case Spark pushes down the semi join and aggregates only their readings.
    """
    by_value = get_finite_readings(weather).groupBy(*HOTEL_DAY_KEYS, "temperature")
    value_counts = by_value.agg(count("*").alias("readings"))
    materialized_days = materialize_with_count(
        find_outlier_days(get_finite_readings(weather), degrees, days_around)
    )
    outlier_days = materialized_days.join_side()
    celsius = (col("temperature") - 32) * 5 / 9
    is_fahrenheit = F.abs(celsius - col("typical")) <= FAHRENHEIT_TOLERANCE
    return (
        lookup_join(
            value_counts.join(outlier_days, HOTEL_DAY_KEYS, "left_semi"),
            outlier_days,
            HOTEL_DAY_KEYS,
            "inner",
        )
        .filter(F.abs(col("temperature") - col("typical")) >= degrees)
        .select(*HOTEL_DAY_KEYS, "temperature", "typical", "readings")
        .withColumn("fault", when(is_fahrenheit, "fahrenheit").otherwise("spike"))
        .withColumn("repaired", when(is_fahrenheit, celsius))
    )


def diagnose_faulty_readings(
    spark: SparkSession,
    data_dir: str,
    *,
    degrees: float = 15.0,
    days_around: int = WINDOW_RADIUS_DAYS
) -> DataFrame:
    """Report readings far from their hotel's rolling median as Fahrenheit values or spikes.

    A single outlier can put a hotel at the top of the range report. The result shows what to
    request from the supplier: the converted value if there is one, otherwise a retraction.
    More than ``days_around`` consecutive faulty days dominate the median, so detecting them
    requires a larger ``days_around``.
    """
    return detect_faulty_readings(
        read_feed(spark, data_dir, "hotel_weather"), degrees, days_around
    )
