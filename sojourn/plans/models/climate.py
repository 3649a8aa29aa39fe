"""Fit seasonal temperature curves per hotel and cluster hotels by climate."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    col,
    cos,
    covar_pop,
    expr,
    first,
    lit,
    sin,
    sqrt,
    stddev_pop,
    try_divide,
    unix_date,
)

from sojourn.operators.clustering import refine_clusters
from sojourn.operators.intervals import count_overlaps_with
from sojourn.operators.ordering import number_rows
from sojourn.plans.readings import compute_daily_temperatures
from sojourn.plans.stays import (
    get_distinct_extended_stays,
    stay_nights,
    raw_stay_columns,
)
from sojourn.sources.feeds import read_feed
from sojourn.sources.scratch import materialize
from sojourn.sources.warehouse import Warehouse

DAYS_PER_YEAR = 365.25
MIN_CURVE_MONTHS = 9
CLIMATE_FEATURES = ["mean_temp", "sd_temp"]


def seasonal_temperature(date_col: str) -> Column:
    """Evaluate each row's fitted temperature curve at the date in ``date_col``."""
    cosine, sine = _seasonal_terms(date_col)
    return col("base_level") + col("cos_weight") * cosine + col("sin_weight") * sine


def fit_seasonal_curves(daily_temps: DataFrame) -> DataFrame:
    """Fit an annual sinusoid for each hotel with data in at least ``MIN_CURVE_MONTHS`` months.

    Least squares with two regressors has a closed-form solution in terms of covariances. These
    are computed over a window, so the residuals can be calculated in the same pass and keep their
    precision even when the fit is nearly perfect.
    """
    hotel_window = Window.partitionBy("hotel_id")
    cosine, sine = _seasonal_terms("weather_day")
    series = daily_temps.withColumns({"c": cosine, "s": sine, "t": col("temperature")})
    covariance_pairs = ["cc", "cs", "ss", "ct", "st"]
    moments = series.withColumns(
        {"months": bit_count(_month_bitmask().over(hotel_window))}
        | {f"mean_{name}": avg(name).over(hotel_window) for name in "cst"}
        | {pair: covar_pop(*pair).over(hotel_window) for pair in covariance_pairs}
    )
    cc, cs, ss, ct, st = map(col, covariance_pairs)
    determinant = cc * ss - cs * cs
    coefficients = {
        "cos_weight": try_divide(ct * ss - st * cs, determinant),
        "sin_weight": try_divide(st * cc - ct * cs, determinant),
    }
    intercept = expr("mean_t - cos_weight * mean_c - sin_weight * mean_s")
    residual = col("temperature") - seasonal_temperature("weather_day")
    return (
        moments.filter(col("months") >= MIN_CURVE_MONTHS)
        .withColumns(coefficients)
        .withColumn("base_level", intercept)
        .groupBy("hotel_id")
        .agg(
            F.count("*").alias("day_count"),
            *(first(name).alias(name) for name in ("base_level", *coefficients)),
            sqrt(avg(residual * residual)).alias("rmse"),
        )
    )


def with_expected_temperature(stays: DataFrame, curves: DataFrame) -> DataFrame:
    """Add ``expected_temperature``, the mean of the hotel's curve over all days of a stay.

    The mean of a sinusoid over consecutive days is its midpoint value times a length-dependent
    damping factor, so stays are not exploded by day. Stays at hotels without a curve are dropped.
    """
    half_day_angle = math.pi / DAYS_PER_YEAR
    midpoint_angle = (unix_date("check_in") + unix_date("check_out")) * half_day_angle
    num_days = stay_nights() + 1
    damping = sin(num_days * half_day_angle) / (num_days * math.sin(half_day_angle))
    seasonality = col("cos_weight") * cos(midpoint_angle) + col("sin_weight") * sin(
        midpoint_angle
    )
    expected_temp = (col("base_level") + damping * seasonality).alias(
        "expected_temperature"
    )
    return stays.join(curves, "hotel_id").select(*stays.columns, expected_temp)


def cluster_by_climate(daily_temps: DataFrame, count: int = 4) -> DataFrame:
    """Cluster hotels with data in all twelve months by temperature mean and standard deviation.

    Clusters start as equal-sized buckets by mean temperature; refinement never worsens the fit.
    """
    climate_stats = (
        daily_temps.groupBy("hotel_id")
        .agg(
            avg("temperature").alias("mean_temp"),
            stddev_pop("temperature").alias("sd_temp"),
            bit_count(_month_bitmask()).alias("months"),
        )
        .filter(col("months") == 12)
        .drop("months")
    )
    ranked = materialize(
        number_rows(climate_stats, [], ["mean_temp", "hotel_id"], "position")
    )
    initial_cluster = _ntile_bucket(col("position"), ranked.count(), count)
    points = ranked.withColumn("cluster_id", initial_cluster).drop("position")
    return refine_clusters(points, CLIMATE_FEATURES, "cluster_id", count)


def _seasonal_terms(date_col: str) -> tuple[Column, Column]:
    angle = unix_date(date_col) * (2 * math.pi) / DAYS_PER_YEAR
    return cos(angle), sin(angle)


def _month_bitmask() -> Column:
    """Aggregate dates into a bitmask with one bit set for each month of the year that has data."""
    return bit_or(expr("shiftleft(1, month(weather_day))"))


def _ntile_bucket(row_number: Column, total_rows: int, count: int) -> Column:
    """Map a 1-based row number to a 0-based ntile bucket; earlier buckets get the extra rows."""
    bucket_size, remainder = divmod(total_rows, count)
    upper_bounds = [
        bucket * bucket_size + min(bucket, remainder) for bucket in range(1, count)
    ]
    return sum(((row_number > bound).cast("int") for bound in upper_bounds), lit(0))


def seasonal_temperature_model(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Fit each hotel's annual temperature curve and write it to ``seasonal_curves``.

    Each row holds the intercept, the cosine and sine coefficients, and the RMSE of the fit.
    A hotel needs temperature data in at least nine months of the year.
    """
    daily_temps = compute_daily_temperatures(
        read_feed(spark, data_dir, "hotel_weather")
    )
    warehouse = warehouse or Warehouse.temporary(spark)
    return warehouse.overwrite("seasonal_curves", fit_seasonal_curves(daily_temps))


def expected_stay_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the seasonal curves to estimate mean temperatures for extended stays with no readings.

    These stays are either in the future or fall within a gap in the hotel's weather data.
    """
    daily_temps = materialize(
        compute_daily_temperatures(read_feed(spark, data_dir, "hotel_weather"))
    )
    stays = get_distinct_extended_stays(read_feed(spark, data_dir, "bookings"))
    stays_with_coverage = count_overlaps_with(
        with_expected_temperature(stays, fit_seasonal_curves(daily_temps)),
        ("check_in", "check_out"),
        daily_temps,
        ("weather_day", "weather_day"),
        key=["hotel_id"],
        name="days_covered",
    )
    stays_without_readings = stays_with_coverage.filter(col("days_covered") == 0)
    return stays_without_readings.select(*raw_stay_columns(), "expected_temperature")


def climate_clusters(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    count: int = 4,
) -> DataFrame:
    """Cluster hotels by temperature mean and standard deviation, and save the centroids.

    Only hotels with temperatures in all twelve months are included, to avoid seasonal bias.
    The centroids are written to ``climate_centres``.
    """
    clustered_hotels = cluster_by_climate(
        compute_daily_temperatures(read_feed(spark, data_dir, "hotel_weather")), count
    )
    centroids = clustered_hotels.groupBy("cluster_id").agg(
        *(avg(name).alias(name) for name in CLIMATE_FEATURES),
        F.count("*").alias("hotels"),
    )
    (warehouse or Warehouse.temporary(spark)).overwrite("climate_centres", centroids)
    return clustered_hotels
