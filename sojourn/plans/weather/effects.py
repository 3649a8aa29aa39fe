"""Analyses of the relationship between stays and temperature."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    covar_pop,
    datediff,
    inline,
    lit,
    stddev_pop,
    struct,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from sojourn.functions.numbers import floor_to, stable_mean
from sojourn.operators.intervals import count_overlaps_with, label_consecutive_runs
from sojourn.operators.skew import repartition_by_size
from sojourn.operators.unions import union_all
from sojourn.plans.readings import (
    HOTEL_DAY_KEYS,
    compute_daily_temperatures,
    hotel_day_window,
    join_stays_to_days,
)
from sojourn.plans.stays import (
    EXTENDED_NIGHTS,
    STAY_KEYS,
    stay_nights,
    get_valid_stays,
    transform_stays_by_key,
)
from sojourn.sources.feeds import read_feed

MIN_CORRELATION_DAYS = 3


def find_heat_spells(
    daily_temperatures: DataFrame, *, degrees: float = 25.0, min_days: int = 3
) -> DataFrame:
    """Each hotel's runs of at least ``min_days`` consecutive days at ``degrees`` or more."""
    hot_days = daily_temperatures.filter(col("temperature") >= degrees)
    return (
        label_consecutive_runs(
            hot_days, ["hotel_id"], unix_date("weather_day"), "spell"
        )
        .groupBy("hotel_id", "spell")
        .agg(
            F.min("weather_day").alias("spell_start"),
            F.max("weather_day").alias("spell_end"),
            F.max("temperature").alias("peak_temperature"),
        )
        .filter(datediff("spell_end", "spell_start") + 1 >= min_days)
        .drop("spell")
    )


def count_stays_during_spells(bookings: DataFrame, spells: DataFrame) -> DataFrame:
    """Add to each heat spell the number of ``stays`` that overlap it by at least one day."""
    return count_overlaps_with(
        spells,
        ("spell_start", "spell_end"),
        get_valid_stays(bookings),
        ("check_in", "check_out"),
        key=["hotel_id"],
        name="stays",
    )


def compute_daily_demand(bookings: DataFrame, weather: DataFrame) -> DataFrame:
    """Return each hotel's daily temperatures, with that night's in-house stay count as ``demand``.

    Readings, check-ins and check-outs are pre-aggregated by day, so a hotel's row count is bounded
    by its number of dates before the shuffle by hotel. Demand is the running total of check-ins
    minus check-outs, which avoids exploding stays into nights or joining them to days.
    """
    occupancy_events = [
        struct(col(date_column).alias("weather_day"), lit(delta).alias("change"))
        for date_column, delta in [("check_in", 1), ("check_out", -1)]
    ]

    def sum_daily_changes(stays: DataFrame, _is_hot: bool) -> DataFrame:
        changes = stays.select("hotel_id", inline(array(*occupancy_events)))
        return changes.groupBy(HOTEL_DAY_KEYS).agg(F.sum("change").alias("change"))

    daily_metrics = union_all(
        [
            transform_stays_by_key(bookings, "hotel_id", sum_daily_changes),
            compute_daily_temperatures(weather),
        ]
    )
    return (
        repartition_by_size(
            daily_metrics, ["hotel_id"], 2 * bookings.count() + weather.count()
        )
        .groupBy(HOTEL_DAY_KEYS)
        .agg(F.sum("change").alias("change"), F.max("temperature").alias("temperature"))
        .withColumn("demand", zeroifnull(F.sum("change").over(hotel_day_window())))
        .dropna(subset="temperature")
        .drop("change")
    )


def compute_demand_correlation(bookings: DataFrame, weather: DataFrame) -> DataFrame:
    """Correlate temperature and demand from :func:`compute_daily_demand` for each hotel."""
    daily_demand = compute_daily_demand(bookings, weather)

    def has_variance(column: str) -> Column:
        return F.max(column) > F.min(column)

    is_defined = (
        (F.count("*") >= MIN_CORRELATION_DAYS)
        & has_variance("temperature")
        & has_variance("demand")
    )
    stddev_product = stddev_pop("temperature") * stddev_pop("demand")
    pearson = try_divide(covar_pop("temperature", "demand"), stddev_product)
    return daily_demand.groupBy("hotel_id").agg(
        F.count("*").alias("day_count"),
        avg("demand").alias("mean_demand"),
        when(is_defined, pearson).alias("correlation"),
    )


def aggregate_by_temperature_band(
    bookings: DataFrame, weather: DataFrame, width: float = 5.0
) -> DataFrame:
    """Aggregate stay count and length by mean temperature band; null band if there is no mean."""
    stay_counts = get_valid_stays(bookings).groupBy(STAY_KEYS).count()
    mean = stable_mean(F.sum("temperature"), F.count("temperature"))
    means = (
        join_stays_to_days(
            stay_counts, compute_daily_temperatures(weather), keep_empty=True
        )
        .groupBy(*STAY_KEYS, "count")
        .agg(mean.alias("mean"))
    )
    count = col("count")
    return means.groupBy(floor_to("mean", width).alias("band_from")).agg(
        F.sum(count).alias("stays"),
        F.sum(when(stay_nights() > EXTENDED_NIGHTS, count).otherwise(0)).alias(
            "extended_stays"
        ),
        (F.sum(stay_nights() * count) / F.sum(count)).alias("mean_nights"),
    )


def heat_spell_stays(
    spark: SparkSession, data_dir: str, *, degrees: float = 25.0, min_days: int = 3
) -> DataFrame:
    """Find each hotel's heat spells and count the stays that overlap them.

    A spell is ``min_days`` or more consecutive days at ``degrees`` or above; a missing day ends
    it. A valid stay counts for each spell that it overlaps, including on its check-out day.
    """
    hot_readings = read_feed(spark, data_dir, "hotel_weather").filter(
        col("avg_tmpr_c") >= degrees
    )
    spells = find_heat_spells(
        compute_daily_temperatures(hot_readings), degrees=degrees, min_days=min_days
    )
    return count_stays_during_spells(read_feed(spark, data_dir, "bookings"), spells)


def demand_temperature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between nightly demand and temperature for each hotel.

    The Pearson correlation is taken over the hotel's days with a temperature, including nights
    with zero demand. It is null for fewer than three days, or if either series is constant.
    """
    return compute_demand_correlation(
        read_feed(spark, data_dir, "bookings"),
        read_feed(spark, data_dir, "hotel_weather"),
    )


def stays_by_temperature_band(
    spark: SparkSession, data_dir: str, *, width: float = 5.0
) -> DataFrame:
    """Compare the number and length of stays across temperature bands.

    Every valid stay is binned into one band of ``width`` degrees by the mean of its daily
    temperatures. Stays with no temperature data fall into the null band.
    """
    bookings = read_feed(spark, data_dir, "bookings")
    return aggregate_by_temperature_band(
        bookings, read_feed(spark, data_dir, "hotel_weather"), width
    )
