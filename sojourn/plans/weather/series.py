"""Range ranking, gap filling and anomaly detection for daily hotel temperatures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    when,
)

from sojourn.functions.months import month_number, month_text
from sojourn.operators.ordering import top_per_group
from sojourn.plans.readings import (
    compute_daily_temperatures,
    hotel_day_window,
    get_finite_readings,
)
from sojourn.plans.reports.temperatures import max_diff
from sojourn.sources.feeds import read_feed


def rank_monthly_temperature_ranges(
    weather_df: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top hotels by temperature range per month, grouped by normalized hotel ID."""
    ranges_df = (
        get_finite_readings(weather_df)
        .groupBy("hotel_id", month_number("weather_day").alias("month"))
        .agg(
            F.max("temperature").alias("max_temp"),
            F.min("temperature").alias("min_temp"),
        )
        .select("*", max_diff())
    )
    top_hotels_df = top_per_group(
        ranges_df, ["month"], [-col("max_diff"), "hotel_id"], count
    )
    month = month_text("month").alias("weather_month")
    return top_hotels_df.select(
        month, "rank", "hotel_id", "max_diff", "max_temp", "min_temp"
    )


def find_gaps(daily_df: DataFrame) -> DataFrame:
    """Return the missing date ranges between each hotel's consecutive observations."""
    intervals_df = daily_df.select(
        "hotel_id",
        date_add("weather_day", 1).alias("gap_start"),
        date_sub(lead("weather_day").over(hotel_day_window()), 1).alias("gap_end"),
    )
    missing_days = datediff("gap_end", "gap_start") + 1
    return intervals_df.withColumn("missing_days", missing_days).filter(
        missing_days > 0
    )


def interpolate_gaps(daily_df: DataFrame, longest_gap: int = 7) -> DataFrame:
    """Linearly interpolate gaps of up to ``longest_gap`` days, keeping the observed rows."""
    deltas_df = daily_df.withColumns(
        {
            "span": datediff(
                lead("weather_day").over(hotel_day_window()), "weather_day"
            ),
            "rise": lead("temperature").over(hotel_day_window()) - col("temperature"),
        }
    )
    missing_days = col("span") - 1
    offset = col("offset")
    days_to_fill = when(missing_days <= longest_gap, missing_days).otherwise(0)
    interpolated = col("temperature") + col("rise") * (offset / col("span"))
    return deltas_df.withColumn(
        "offset", explode(sequence(lit(0), days_to_fill))
    ).select(
        "hotel_id",
        date_add("weather_day", offset).alias("weather_day"),
        when(offset == 0, col("temperature"))
        .otherwise(interpolated)
        .alias("temperature"),
        when(offset == 0, "observed").otherwise("interpolated").alias("origin"),
    )


def detect_anomalies(
    daily_df: DataFrame,
    *,
    look_back: int = 30,
    min_days: int = 10,
    degrees: float = 8.0,
) -> DataFrame:
    """Return days at least ``degrees`` from the rolling mean of the prior ``look_back`` days."""
    trailing_window = hotel_day_window().rangeBetween(-look_back, -1)
    baseline_df = daily_df.withColumns(
        {
            "baseline": avg("temperature").over(trailing_window),
            "baseline_days": F.count("*").over(trailing_window).cast("int"),
        }
    )
    is_outlier = F.abs(col("temperature") - col("baseline")) >= degrees
    return baseline_df.filter((col("baseline_days") >= min_days) & is_outlier)


def top_temperature_ranges_per_month(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Rank the hotels with the widest temperature range within each month.

    Unlike the overall report, this groups by numeric hotel ID rather than by listing, and uses
    only finite readings with a strictly parsed date. Ties are broken by hotel ID.
    """
    return rank_monthly_temperature_ranges(
        read_feed(spark, data_dir, "hotel_weather"), count
    )


def weather_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the date ranges missing from each hotel's weather data.

    A stay that begins or ends in a gap is excluded from the trend table. Dates before a hotel's
    first observation or after its last do not count as gaps.
    """
    return find_gaps(
        compute_daily_temperatures(read_feed(spark, data_dir, "hotel_weather"))
    )


def fill_weather_gaps(
    spark: SparkSession, data_dir: str, *, longest_gap: int = 7
) -> DataFrame:
    """Build a daily temperature series per hotel, interpolating across short gaps.

    Gaps of more than ``longest_gap`` days are left unfilled. The ``origin`` column marks each row
    as observed or interpolated.
    """
    daily_df = compute_daily_temperatures(read_feed(spark, data_dir, "hotel_weather"))
    return interpolate_gaps(daily_df, longest_gap)


def temperature_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    look_back: int = 30,
    min_days: int = 10,
    degrees: float = 8.0,
) -> DataFrame:
    """Flag daily temperatures that deviate from the hotel's rolling baseline.

    Sensor faults would otherwise dominate the range ranking. A day is flagged if it is ``degrees``
    or more from the mean of the preceding ``look_back`` days, of which at least ``min_days`` must
    have a temperature.
    """
    daily_df = compute_daily_temperatures(read_feed(spark, data_dir, "hotel_weather"))
    return detect_anomalies(
        daily_df, look_back=look_back, min_days=min_days, degrees=degrees
    )
